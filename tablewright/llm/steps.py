"""Helpers for materializing and joining the intermediate results of multi-pass operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import broadcast_if_small, drop_materialized, materialize

MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_step(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files and drop ``replacing``."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized = materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    if replacing is not None:
        drop_materialized(replacing)
    return materialized


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and, if it is small, broadcast it to avoid shuffling the corpus."""
    return broadcast_if_small(materialize_step(df), max_bytes=MAX_BROADCAST_BYTES)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key``, allowing Spark to split hot keys across tasks.

    Spark splits a skewed join only if it shuffles both sides for that join, but an aggregate is
    already partitioned by its key. Passing the key through a generator hides this from the planner.
    """
    return df.join(agg_df.withColumn(key, F.explode(F.array(key))), key, how)
