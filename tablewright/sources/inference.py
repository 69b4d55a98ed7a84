"""Schema inference for delivered files with no declared schema.

Inference scans every value rather than sampling, so a single value can determine a column's type
and file order does not matter. Unreadable files and records with too many fields are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.errors import BadFileError, ColumnError
from tablewright.functions.missing import tokens_to_null
from tablewright.functions.parsing import infer_type_from_kinds
from tablewright.sources.feeds import (
    RECORD_KEY_COLUMNS,
    FileFormat,
    explode_records,
    has_too_many_fields,
    extract_cells,
    with_header_indexes,
)

# Matches the worksheet column limit. More distinct names than this indicates headerless files.
MAX_COLUMNS = 16_384


def infer_file_schemas(deliveries: DataFrame, file_format: FileFormat) -> DataFrame:
    """Infer each file's schema: one row per header field with its ``dtype`` and ``non_null`` count."""
    field_stats = _profile_header_fields(file_format.blocks(deliveries), file_format)
    dtype = infer_type_from_kinds(F.col("kinds")).alias("dtype")
    return field_stats.select("file_id", "ordinal", "column_name", dtype, "non_null")


def infer_feed_schema(deliveries: DataFrame, file_format: FileFormat) -> DataFrame:
    """Infer the merged schema of all files, with ``dtype``, ``n_files`` and ``non_null`` per column.

    If a header has duplicate column names, the first occurrence is used.
    """
    return _profile_feed_columns(file_format.blocks(deliveries), file_format).drop(
        "first_seen"
    )


def load_with_inferred_schema(
    deliveries: DataFrame, file_format: FileFormat, strict: bool = False
) -> DataFrame:
    """Load all records using the :func:`infer_feed_schema` schema, with columns in first-seen order.

    Columns missing from a file are null in its records. Names that collide case-insensitively get
    a numeric suffix. If ``strict`` is set, an unreadable file raises ``BadFileError``.
    """
    blocks = materialize(file_format.blocks(deliveries))
    if strict and (bad_file := blocks.where(F.col("file_fault").isNotNull()).first()):
        raise BadFileError(f"{bad_file.file_name}: {bad_file.file_fault}")
    columns = (
        _profile_feed_columns(blocks, file_format)
        .orderBy("first_seen")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ColumnError(f"the files name more than {MAX_COLUMNS} different columns")

    column_names = [column.column_name for column in columns]
    records = explode_records(with_header_indexes(blocks, column_names), file_format)
    records = records.where(F.col("record_no").isNotNull() & ~has_too_many_fields())
    records, cell_columns, text_columns = extract_cells(
        records, file_format, len(column_names)
    )
    value_columns = [
        (
            file_format.display(cell, text)
            if column.dtype == "string"
            else file_format.value(cell, text, column.dtype)
        )
        for column, cell, text in zip(
            columns, map(F.col, cell_columns), map(F.col, text_columns)
        )
    ]
    return records.select(*RECORD_KEY_COLUMNS, *value_columns).toDF(
        *_disambiguate_column_names([*RECORD_KEY_COLUMNS, *column_names])
    )


def _profile_header_fields(blocks: DataFrame, file_format: FileFormat) -> DataFrame:
    """Compute value kinds and non-null counts per file and header field, with map-side aggregation."""
    ordinal, name, cell, text = map(F.col, ("ordinal", "column_name", "cell", "text"))
    return (
        explode_records(blocks, file_format)
        .where(~has_too_many_fields() & F.col("file_fault").isNull())
        .select("*", F.posexplode("header").alias("ordinal", "column_name"))
        .withColumn("cell", F.get("cells", ordinal))
        .withColumn("text", file_format.text(cell))
        .withColumn("text", tokens_to_null("text"))
        .groupBy("file_id", ordinal, name)
        .agg(
            F.bit_or(file_format.kind(cell, text)).alias("kinds"),
            F.count(text).alias("non_null"),
        )
    )


def _profile_feed_columns(blocks: DataFrame, file_format: FileFormat) -> DataFrame:
    return (
        _profile_header_fields(blocks, file_format)
        .where(F.col("column_name").isNotNull())
        .groupBy("file_id", "column_name")
        .agg(
            *(
                F.min_by(name, "ordinal").alias(name)
                for name in ("ordinal", "kinds", "non_null")
            )
        )
        .groupBy("column_name")
        .agg(
            infer_type_from_kinds(F.bit_or("kinds")).alias("dtype"),
            F.count("*").alias("n_files"),
            F.sum("non_null").alias("non_null"),
            F.min(F.struct("file_id", "ordinal")).alias("first_seen"),
        )
    )


def _disambiguate_column_names(column_names: Sequence[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in column_names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())
