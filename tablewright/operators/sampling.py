"""Exact-size random sampling.

Each row gets a seeded hash of its key, and the rows with the lowest hashes are selected. A sample
therefore depends only on the seed and the keys, not on partitioning or task retries. Large samples
are selected by filtering on the hash, without shuffling rows.

The key should be unique. Rows with duplicate keys are selected together, except at the cutoff
key, where only enough rows are taken to reach the sample size.
"""

from collections.abc import Callable
from math import floor
from numbers import Real

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.operators.columns import require_columns
from tablewright.operators.positions import MAX_TOP_ROWS

_SAMPLE_HASH = "_lot"
_HASH_BITS = 64
_BITS_PER_PASS = 10


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer."""
    if n < 0:
        raise ValueError(f"cannot draw {n} rows")
    hashed_df = _add_sample_hash(df, key, seed)
    if n <= MAX_TOP_ROWS:
        return hashed_df.orderBy(_SAMPLE_HASH, col(key)).limit(n).drop(_SAMPLE_HASH)
    return _select_lowest_hashes(hashed_df, key, lambda n_rows: min(n, n_rows)).drop(
        _SAMPLE_HASH
    )


def sample_share(df: DataFrame, fraction: Real, key: str, seed: int = 0) -> DataFrame:
    """Sample a fraction of the rows, rounded down, like :func:`sample_rows`.

    Pass a ``Fraction`` to avoid floating-point error in the sample size.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie from 0 to 1, not {fraction}")
    hashed_df = _add_sample_hash(df, key, seed)
    return _select_lowest_hashes(
        hashed_df, key, lambda n_rows: floor(n_rows * fraction)
    ).drop(_SAMPLE_HASH)


def _add_sample_hash(df: DataFrame, key: str, seed: int) -> DataFrame:
    require_columns(df, [key])
    return df.withColumn(_SAMPLE_HASH, F.xxhash64(F.lit(seed).cast("bigint"), col(key)))


def _select_lowest_hashes(
    hashed_df: DataFrame, key: str, get_sample_size: Callable[[int], int]
) -> DataFrame:
    """Return the ``get_sample_size(n_rows)`` rows with the lowest hashes.

    Hashes are uniform, so a histogram of their leading bits locates a small bucket containing the
    cutoff. Each pass over the key column narrows that bucket until a top-k can select the rest.
    """
    shift = _HASH_BITS - _BITS_PER_PASS
    buckets = _count_by_leading_bits(hashed_df, shift)
    remaining = get_sample_size(sum(count for _, count in buckets))
    if not remaining:
        return hashed_df.limit(0)
    while True:
        for prefix, count in buckets:
            if remaining <= count:
                break
            remaining -= count
        candidates_df = hashed_df.where(F.shiftright(_SAMPLE_HASH, shift) == prefix)
        if remaining <= MAX_TOP_ROWS or shift == 0:
            break
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = _count_by_leading_bits(candidates_df, shift)

    lowest_hashes = [
        value
        for (value,) in candidates_df.select(_SAMPLE_HASH)
        .orderBy(_SAMPLE_HASH)
        .take(MAX_TOP_ROWS + 1)
    ]
    cutoff_hash = lowest_hashes[:remaining][-1]
    if remaining == count or lowest_hashes[: remaining + 1][-1] > cutoff_hash:
        return hashed_df.where(F.col(_SAMPLE_HASH) <= cutoff_hash)
    lower_buckets_df = hashed_df.where(F.shiftright(_SAMPLE_HASH, shift) < prefix)
    return lower_buckets_df.union(
        candidates_df.orderBy(_SAMPLE_HASH, col(key)).limit(remaining)
    )


def _count_by_leading_bits(hashed_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Return up to ``2**_BITS_PER_PASS`` (hash prefix, row count) pairs, sorted by prefix."""
    return sorted(
        hashed_df.groupBy(F.shiftright(_SAMPLE_HASH, shift)).count().collect()
    )
