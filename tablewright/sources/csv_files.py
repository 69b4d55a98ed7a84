"""Read and write CSV directories with Spark's built-in CSV source, preserving text exactly.

Use this module for well-formed files of any size that share a header. For external files with
varying headers or records that need validation, use :mod:`tablewright.sources.feeds`.
"""

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tablewright.errors import BadFileError
from tablewright.functions.classify import where
from tablewright.functions.missing import MISSING_TOKENS, nan_to_null, tokens_to_null
from tablewright.functions.names import col
from tablewright.functions.parsing import (
    ValueKind,
    parse_text,
    infer_value_kind,
    infer_type_from_kinds,
)
from tablewright.operators.columns import data_columns
from tablewright.sources.file_order import (
    FILE,
    ROW_SEQUENCE,
    SPLIT,
    number_rows_in_file_order,
    with_file_split,
)
from tablewright.sources.outputs import Output, resolve_current_paths

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

# Override Spark's defaults: escape quotes by doubling them, and preserve backslashes, NULs and
# leading or trailing whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# How the CSV writer serializes infinite doubles.
_INFINITIES = ("Infinity", "-Infinity")


def csv_writer(
    df: DataFrame, timestamp_format: str = TIMESTAMP_FORMAT
) -> DataFrameWriter:
    """Return a CSV writer for the data columns, excluding positions and labels.

    It writes a header row, and missing values become empty fields.
    """
    column_names = data_columns(df)
    # Unquoted, a record with a single empty field would be an empty line, which readers skip.
    empty_value = '""' if len(column_names) == 1 else ""
    return (
        df.select(*(nan_to_null(df, name).alias(name) for name in column_names))
        .write.format("csv")
        .options(
            **_DIALECT, lineSep="\n", nullValue=empty_value, emptyValue=empty_value
        )
        .option("timestampNTZFormat", timestamp_format)
    )


def write_csv(
    df: DataFrame, output_dir: str, timestamp_format: str = TIMESTAMP_FORMAT
) -> str:
    """Overwrite an :class:`Output` with CSV files and return the directory containing them."""
    output = Output(df.sparkSession, output_dir)
    return output.replace(df, lambda output_df: csv_writer(output_df, timestamp_format))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: tuple[str, ...] = MISSING_TOKENS,
    numbered: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, a CSV directory, or the current version of a :func:`write_csv` output.

    Without a ``schema``, one extra pass infers each column's type as the first of bigint, double,
    boolean and string that fits all its values; dates remain strings. The job fails if a header
    differs from the other headers or the schema, a record has too many fields, or a value cannot
    be parsed as its declared type.

    Tokens in ``missing`` become null. ``numbered`` adds positions and default labels in file order.
    Multiline parsing makes files unsplittable, so disable ``multi_line`` for very large files with
    no quoted line breaks. In both modes, a quick scan of the raw lines detects content that
    Spark's parser would alter.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = resolve_current_paths(spark, path)
    multi_line = multi_line or _has_blank_records(spark, paths)
    crlf_files = _files_with_quoted_crlf(spark, paths) if multi_line else []
    raw_df = _scan_as_text(
        spark, paths, schema and schema.names, multi_line, crlf_files
    )
    return _apply_schema(raw_df, schema, missing, numbered)


def read_saved_csv(
    spark: SparkSession,
    output_dir: str,
    missing: tuple[str, ...] = MISSING_TOKENS,
    numbered: bool = False,
) -> DataFrame:
    """Read a :func:`write_csv` output like :func:`read_csv`, using its known schema and line endings."""
    output = Output(spark, output_dir)
    schema = output.schema()
    return _apply_schema(
        _scan_as_text(spark, output.paths(), schema.names), schema, missing, numbered
    )


def _apply_schema(
    raw_df: DataFrame,
    schema: StructType | None,
    missing: tuple[str, ...],
    numbered: bool,
) -> DataFrame:
    column_names = raw_df.drop(FILE, SPLIT).columns
    if numbered:
        raw_df = raw_df.withColumn(ROW_SEQUENCE, F.monotonically_increasing_id())
    text_df = raw_df.withColumns(
        {name: tokens_to_null(name, missing) for name in column_names}
    )
    column_types = (
        _get_declared_types(schema)
        if schema
        else _infer_column_types(text_df, column_names)
    )
    typed_df = text_df.withColumns(
        {name: _parse_or_fail(name, column_types[name]) for name in column_names}
    )
    return (
        number_rows_in_file_order(typed_df) if numbered else typed_df.drop(FILE, SPLIT)
    )


def _has_blank_records(spark: SparkSession, paths: list[str]) -> bool:
    """Check for whitespace-only records, which Spark drops when ``multiLine`` is disabled."""
    return (
        not spark.read.text(paths)
        .where(F.col("value").rlike(r"\A[\x00-\x20]+\z"))
        .isEmpty()
    )


def _files_with_quoted_crlf(spark: SparkSession, paths: list[str]) -> list[str]:
    """Find CRLF files with quoted line breaks, which Spark normalizes to LF unless ``lineSep`` is set."""
    line = F.col("value")
    ends_in_crlf = line.endswith("\r") & (F.instr(line, "\r") == F.length(line))
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    files = (
        with_file_split(spark.read.text(paths, lineSep="\n"))
        .withColumn(
            ROW_SEQUENCE, F.when(F.col(SPLIT) == 0, F.monotonically_increasing_id())
        )
        .groupBy(FILE)
        .agg(
            (F.min_by(ends_in_crlf, ROW_SEQUENCE) & F.bool_or(n_quotes % 2 == 1)).alias(
                "is_affected"
            )
        )
    )
    return [file for file, _ in files.where("is_affected").collect()]


def _scan_as_text(
    spark: SparkSession,
    paths: list[str],
    column_names: list[str] | None,
    multi_line: bool = True,
    crlf_files: Sequence[str] = (),
) -> DataFrame:
    """Read all fields as strings and add the ``FILE`` and ``SPLIT`` metadata columns."""

    def build_reader(**options: object) -> DataFrameReader:
        return spark.read.options(**_DIALECT, multiLine=multi_line, **options)

    has_renamed_columns = False
    if column_names is None:
        column_names = build_reader().csv(paths).columns
        raw_df = build_reader().csv(
            paths, _build_string_schema(column_names), header=False
        )
        header = raw_df.first()
        # Spark renames blank and duplicate column names, and then cannot validate the headers.
        has_renamed_columns = header is not None and header != tuple(column_names)
        if has_renamed_columns:
            _validate_header(raw_df, header)

    def scan_files(**options: object) -> DataFrame:
        reader = build_reader(
            enforceSchema=has_renamed_columns, maxColumns=len(column_names), **options
        )
        return with_file_split(reader.csv(paths, _build_string_schema(column_names)))

    if not crlf_files:
        return scan_files()
    is_crlf = F.col(FILE).isin(*crlf_files)
    return scan_files().where(~is_crlf).union(scan_files(lineSep="\r\n").where(is_crlf))


def _validate_header(raw_df: DataFrame, header: tuple[str | None, ...]) -> None:
    """Raise ``BadFileError`` unless ``header`` is the first record of every file."""
    fields = F.array(*map(col, raw_df.columns)).alias("fields")
    mismatch = (
        with_file_split(raw_df)
        .where(F.col(SPLIT) == 0)
        .select(FILE, fields, F.monotonically_increasing_id().alias(ROW_SEQUENCE))
        .groupBy(FILE)
        .agg(F.min_by("fields", ROW_SEQUENCE).alias("fields"))
        .where(F.col("fields") != F.lit(list(header)).cast("array<string>"))
        .first()
    )
    if mismatch:
        raise BadFileError(
            f"{mismatch[FILE]}: header {mismatch.fields} differs from {list(header)}"
        )


def _build_string_schema(column_names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _get_declared_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _infer_column_types(text_df: DataFrame, column_names: list[str]) -> dict[str, str]:
    def infer_kind(text: Column) -> Column:
        return where(
            text.isin(*_INFINITIES), ValueKind.FRACTION.value, infer_value_kind(text)
        )

    types_df = text_df.agg(
        *(
            infer_type_from_kinds(F.bit_or(infer_kind(col(name))))
            for name in column_names
        )
    )
    return dict(zip(column_names, types_df.first()))


def _parse_or_fail(name: str, dtype: str) -> Column:
    text = col(name)
    if dtype == "string":
        return text
    fallback = F.raise_error(
        F.concat(F.lit(f"column {name!r} takes {dtype} values, not "), text)
    )
    if dtype == "double":
        fallback = where(text.isin(*_INFINITIES), text.cast(dtype), fallback)
    return F.when(text.isNotNull(), F.coalesce(parse_text(text, dtype), fallback))
