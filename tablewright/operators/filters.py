"""Filter rows by boolean masks or predicate strings. Row labels are preserved."""

from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import PredicateError
from tablewright.functions.masks import any_of
from tablewright.functions.names import col
from tablewright.functions.predicates import parse_predicate
from tablewright.operators.columns import require_columns, select

# Each predicate needs two aggregate fields, and Spark's codegen is limited to 100 fields.
PREDICATES_PER_SCAN = 50


def keep(df: DataFrame, mask: Column, *columns: str) -> DataFrame:
    """Filter rows by a mask and select the given columns (default: all)."""
    filtered_df = df.where(mask)
    return select(filtered_df, *columns) if columns else filtered_df


def query(df: DataFrame, predicate: str) -> DataFrame:
    """Filter rows by a predicate string. Raise ``PredicateError`` if it is invalid."""
    return df.where(parse_predicate(df, predicate))


def screen(
    df: DataFrame, masks: Mapping[str, Column], output_col: str = "screen"
) -> DataFrame:
    """Evaluate several named masks in one scan, returning each row once per matching mask."""
    matched_names = F.array(
        *(F.when(mask, mask_name) for mask_name, mask in masks.items())
    )
    matched_df = df.where(any_of(masks.values())).select(
        F.explode(matched_names).alias(output_col), "*"
    )
    return matched_df.where(col(output_col).isNotNull())


def count_matches(
    df: DataFrame, key_col: str, predicates_df: DataFrame, predicate_col: str
) -> DataFrame:
    """Count the rows of ``df`` that match each predicate in ``predicates_df``.

    Adds ``is_valid``, ``n_matches`` and ``first_key`` (the minimum matching ``key_col``) to
    ``predicates_df``. Invalid predicates get nulls for the last two and do not affect the others.
    Distinct predicates are fetched to the driver to build the plan; ``df`` is only aggregated.
    """
    require_columns(df, [key_col])
    require_columns(predicates_df, [predicate_col])
    valid_predicates = _iter_valid_predicates(
        df, predicates_df.select(col(predicate_col)).distinct()
    )
    counts_df = _count_predicate_batch(
        df.limit(0), key_col, predicate_col, {"": F.lit(False)}
    ).limit(0)
    while masks := dict(islice(valid_predicates, PREDICATES_PER_SCAN)):
        counts_df = counts_df.unionByName(
            _count_predicate_batch(df, key_col, predicate_col, masks)
        )
    return predicates_df.join(counts_df, predicate_col, "left").select(
        *map(col, predicates_df.columns),
        F.col("n_matches").isNotNull().alias("is_valid"),
        "n_matches",
        "first_key",
    )


def _iter_valid_predicates(
    df: DataFrame, predicates_df: DataFrame
) -> Iterator[tuple[str, Column]]:
    for (predicate,) in predicates_df.toLocalIterator():
        try:
            yield predicate, parse_predicate(df, predicate)
        except PredicateError:
            continue


def _count_predicate_batch(
    df: DataFrame, key_col: str, predicate_col: str, masks: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [
        F.struct(
            F.lit(predicate).alias(predicate_col),
            F.count_if(mask).alias("n_matches"),
            F.min(F.when(mask, col(key_col))).alias("first_key"),
        )
        for predicate, mask in masks.items()
    ]
    return df.agg(F.array(*agg_exprs).alias("results")).select(F.inline("results"))
