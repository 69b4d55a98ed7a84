"""Prefiltering a table before a join to avoid shuffling unmatched rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col

MAX_BITS_CONFIG_KEY = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# 8 bits per key gives a false positive rate of about 2%. Spark caps the filter size, and once
# that leaves fewer than 4 bits per key, most unmatched rows pass the filter.
_BITS_PER_KEY = 8
_MIN_BITS_PER_KEY = 4

# Every task shuffles a full-size filter, regardless of how many keys it inserted.
_KEYS_PER_TASK = 2_000_000


def bloom_prefilter(df: DataFrame, build_df: DataFrame, join_key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``join_key`` is in ``build_df``, allowing false positives.

    Uses the runtime Bloom filter that Spark injects into some joins, but not into joins with an
    aggregate. Its size is capped by ``MAX_BITS_CONFIG_KEY`` (8 MB by default). ``df`` is returned
    unfiltered if ``build_df`` has too many rows for that cap, or a different key type, which would
    hash differently. ``build_df`` is counted and then scanned, so it should be materialized.
    """
    spark = df.sparkSession
    if df.schema[join_key].dataType != build_df.schema[join_key].dataType:
        return df
    n_keys = max(build_df.count(), 1)
    if n_keys * _MIN_BITS_PER_KEY > int(spark.conf.get(MAX_BITS_CONFIG_KEY)):
        return df
    key_hash = F.xxhash64(col(join_key))
    size_args = [F.lit(n).cast("bigint") for n in (n_keys, n_keys * _BITS_PER_KEY)]
    bloom_agg = _call_internal_function(
        spark, "aggregate.BloomFilterAggregate", key_hash, *size_args
    )
    bloom_filter = (
        build_df.coalesce(math.ceil(n_keys / _KEYS_PER_TASK)).agg(bloom_agg).scalar()
    )
    return df.where(
        _call_internal_function(
            spark, "BloomFilterMightContain", bloom_filter, key_hash
        )
    )


def _call_internal_function(
    spark: SparkSession, name: str, *arguments: Column
) -> Column:
    """Build a Catalyst expression that is not exposed through PySpark or SQL."""
    sql = spark._jvm.org.apache.spark.sql
    expression_class = getattr(sql.catalyst.expressions, name)
    utils = sql.classic.ExpressionUtils
    return Column(
        utils.column(expression_class(*(utils.expression(c._jc) for c in arguments)))
    )
