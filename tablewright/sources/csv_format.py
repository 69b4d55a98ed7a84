"""Parse delivered CSV files into records and fields using Spark expressions.

Files are comma-delimited UTF-8 with an optional byte order mark and LF or CRLF line endings.
Double-quoted fields may contain commas, line breaks and doubled quotes. Spaces and backslashes are
preserved, and empty lines are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import (
    has_low_parallelism,
    get_shuffle_partitions,
    count_input_splits,
    get_task_slots,
)
from tablewright.functions.classify import where
from tablewright.functions.parsing import parse_text, infer_value_kind
from tablewright.sources.feeds import FileFormat

EMPTY_FILE = "empty_file"

# A record is unquoted text interleaved with quoted fields and stray quotes or carriage returns. All
# groups use possessive quantifiers, so matching takes linear time and constant stack space
# regardless of field length.
_UNQUOTED_PATTERN = r'[^"\r\n]*'
_QUOTED_PATTERN = r'(?:"[^"]*")++'
_FIELD_START_PATTERN = r"(?<![^,\n])"
_QUOTE_OR_CR_PATTERN = rf'(?!\n)(?:{_FIELD_START_PATTERN}{_QUOTED_PATTERN}|"|\r(?!\n))'
_RECORD_PATTERN = (
    rf"(?!\r?\n|\z){_UNQUOTED_PATTERN}(?:{_QUOTE_OR_CR_PATTERN}{_UNQUOTED_PATTERN})*+"
)
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_UNQUOTE_PATTERN = r'\A"|"\z|"(")'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BLOCK_KEY_COLUMNS = ("file_id", "first_row")


@dataclass(frozen=True)
class CsvFormat(FileFormat):
    """Parser for CSV deliveries.

    Files larger than ``large_file_bytes`` are split into blocks of ``block_rows`` records and
    repartitioned across all tasks. Each file is read once. If the deliveries have a ``length``
    column, small files are parsed without a shuffle. Otherwise, the small files in each input
    partition are shuffled to a single parsing task.
    """

    large_file_bytes: int = 1 << 20
    block_rows: int = 2_000

    def blocks(self, deliveries: DataFrame) -> DataFrame:
        spark = deliveries.sparkSession
        if has_low_parallelism(deliveries):
            raw_blocks = self._cut(deliveries).repartition(
                get_task_slots(spark), *_BLOCK_KEY_COLUMNS
            )
        elif "length" in deliveries.columns:
            is_large = F.col("length") > self.large_file_bytes
            large_file_blocks = self._cut(deliveries.where(is_large))
            large_file_blocks = large_file_blocks.repartition(
                get_shuffle_partitions(spark), *_BLOCK_KEY_COLUMNS
            )
            raw_blocks = large_file_blocks.union(self._cut(deliveries.where(~is_large)))
        else:
            n_partitions = max(count_input_splits(deliveries), get_task_slots(spark))
            hash_partition_id = F.pmod(F.hash(*_BLOCK_KEY_COLUMNS), F.lit(n_partitions))
            partition_id = where(
                F.col("is_large"), hash_partition_id, F.spark_partition_id()
            )
            raw_blocks = (
                self._cut(deliveries)
                .withColumn("task", partition_id)
                .repartitionById(n_partitions, "task")
            )
        return raw_blocks.select(
            "file_id",
            "file_name",
            F.when(F.col("header") == "", EMPTY_FILE).alias("file_fault"),
            F.transform(self.cells(F.col("header")), self.text).alias("header"),
            "first_row",
            F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0).alias("rows"),
        )

    def cells(self, row: Column) -> Column:
        fields = F.regexp_extract_all(
            F.concat(row, F.lit(",")), F.lit(_FIELD_PATTERN), 1
        )
        return where(row.contains('"'), fields, F.split(row, ",", -1))

    def text(self, cell: Column) -> Column:
        return where(
            cell.startswith('"'), F.regexp_replace(cell, _UNQUOTE_PATTERN, "$1"), cell
        )

    def value(self, cell: Column, text: Column, dtype: str) -> Column:
        return parse_text(text, dtype)

    def kind(self, cell: Column, text: Column) -> Column:
        return infer_value_kind(text)

    def _cut(self, deliveries: DataFrame) -> DataFrame:
        """Split files into blocks, one per output row. A small file is a single block."""
        block_pattern = rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{self.block_rows}}}+"
        block_contents = F.regexp_extract_all("content", F.lit(block_pattern), 0)
        blocks = F.posexplode_outer(
            where(F.col("is_large"), block_contents, F.array("content"))
        )
        return (
            _with_header(deliveries)
            .withColumn("is_large", F.octet_length("content") > self.large_file_bytes)
            .select(
                "file_id",
                "file_name",
                "header",
                "is_large",
                blocks.alias("nth", "content"),
            )
            .withColumn("first_row", F.col("nth").cast("bigint") * self.block_rows)
            .drop("nth")
        )


def _with_header(deliveries: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    bytes_after_bom = F.substr(
        text.cast("binary"), F.lit(len(_BYTE_ORDER_MARK.encode()) + 1)
    )
    content = where(
        text.startswith(_BYTE_ORDER_MARK), bytes_after_bom.cast("string"), text
    )
    return deliveries.select(
        "file_id", "file_name", content.alias("content")
    ).withColumn("header", F.regexp_extract("content", _RECORD_PATTERN, 0))
