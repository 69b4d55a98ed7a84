"""Number rows in storage order: by file name, then by position within the file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import broadcast_if_small, materialize
from tablewright.functions.classify import where
from tablewright.functions.names import col
from tablewright.operators.columns import LABEL, POS
from tablewright.operators.positions import with_running_total

FILE = "_file"
SPLIT = "_split"
ROW_SEQUENCE = "_serial"

_SPAN = "_span"


def with_file_split(df: DataFrame) -> DataFrame:
    """Add each row's source file path and input split start offset to a file scan."""
    return df.withColumns(
        {FILE: F.col("_metadata.file_path"), SPLIT: F.col("_metadata.file_block_start")}
    )


def number_rows_in_file_order(df: DataFrame) -> DataFrame:
    """Replace ``FILE``, ``SPLIT`` and ``ROW_SEQUENCE`` with a zero-based position and matching label.

    ``ROW_SEQUENCE`` must be consecutive within a split but may start at any value. Only per-split
    counts are sorted and summed. Rows are not shuffled unless there are too many splits to broadcast.

    ``df`` is scanned twice. If its splits or sequence numbers differ between scans, for example after
    a change in cluster size or split settings, the job fails rather than misnumber a row.
    """
    split_stats = materialize(
        df.groupBy(FILE, SPLIT).agg(
            F.count("*").alias("n_rows"), F.min(ROW_SEQUENCE).alias("first")
        )
    )
    splits_with_paths = split_stats.withColumn("name", _decode_path(F.col(FILE)))
    split_offsets = with_running_total(
        splits_with_paths, ["name", SPLIT], F.col("n_rows"), "start"
    )
    spans = split_offsets.select(
        FILE, SPLIT, F.struct("start", "first", "n_rows").alias(_SPAN)
    )
    data_columns = [
        col(name)
        for name in df.columns
        if name not in (FILE, SPLIT, ROW_SEQUENCE, POS, LABEL)
    ]
    span = F.col(_SPAN)
    row_offset = F.col(ROW_SEQUENCE) - span["first"]
    split_error = F.raise_error(
        F.concat(F.col(FILE), F.lit(" was split differently when counted"))
    )
    position = where(
        (row_offset >= 0) & (row_offset < span["n_rows"]),
        span["start"] + row_offset,
        split_error,
    )
    joined_df = df.join(broadcast_if_small(spans), [FILE, SPLIT], "left")
    return joined_df.select(position.alias(POS), position.alias(LABEL), *data_columns)


def _decode_path(uri: Column) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
