"""Schemas, locations and readers for the inputs of the sales and athlete jobs.

An input called ``name`` is the Parquet file or directory ``<data_dir>/<name>.parquet``. For a
feed, that table has one row per raw file. Batch jobs can instead read the raw files from
``<data_dir>/<name>/``; streaming jobs require the table.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import MissingInputError
from tablewright.filesystem import FileSystem, escape_glob, join_path
from tablewright.operators.ordering import SortKey
from tablewright.sources.csv_format import CsvFormat
from tablewright.sources.feeds import Feed
from tablewright.sources.folders import read_deliveries
from tablewright.sources.parquet import read_parquet
from tablewright.sources.workbooks import SheetFormat

# Unique key of the sales and biography tables. Rows are ordered by this key, ascending.
ROW_ID = "row_id"
ROW_ORDER = SortKey(ROW_ID, clustered=True)

SALE_COLUMNS = (ROW_ID, "day_name", "coffee_type", "units_sold", "shop_id", "sold_at")

COFFEE_FEED = Feed(
    "coffee_csv",
    CsvFormat(),
    {"Day": "string", "Coffee Type": "string", "Units Sold": "bigint"},
)
BIOS_FEED = Feed(
    "bios_csv",
    CsvFormat(),
    {
        "athlete_id": "bigint",
        "name": "string",
        "born_date": "string",
        "born_city": "string",
        "born_country": "string",
        "height_cm": "double",
        "weight_kg": "double",
        "notes": "string",
    },
)
WORKBOOK_FEED = Feed(
    "workbooks",
    SheetFormat("results"),
    {
        "athlete_id": "bigint",
        "games_year": "int",
        "season": "string",
        "discipline": "string",
        "event_name": "string",
        "country": "string",
        "team": "string",
        "place": "int",
        "tied": "boolean",
        "medal": "string",
        "held_on": "date",
    },
)
CSV_FEEDS = (COFFEE_FEED, BIOS_FEED)
FEEDS = (*CSV_FEEDS, WORKBOOK_FEED)

# Maps coffee CSV headers to sales table column names.
SALE_COLUMN_MAPPING = {
    "Day": "day_name",
    "Coffee Type": "coffee_type",
    "Units Sold": "units_sold",
}

# Tables not listed here are read with the schema stored in their Parquet files.
SCHEMAS = {
    "coffee": (
        "row_id bigint, day_name string, coffee_type string, units_sold bigint, shop_id bigint,"
        " sold_at timestamp_ntz"
    ),
    "coffee_edits": "edit_id bigint, row_id bigint, units_sold bigint, edited_at timestamp_ntz",
    "coffee_lookups": "request_id bigint, row_id bigint",
    "bios": (
        "row_id bigint, athlete_id bigint, name string, born_date string, born_city string,"
        " born_country string, height_cm double, weight_kg double, notes string"
    ),
    "saved_filters": "filter_id bigint, filter_text string",
    "coffee_csv": "file_id bigint, file_name string, csv_text string",
    "bios_csv": "file_id bigint, file_name string, csv_text string",
    "workbooks": "file_id bigint, file_name string, xlsx_bytes binary",
}

_RAW_FILE_COLUMNS = ("file_id", "file_name", "content")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    path = _table_path(data_dir, name)
    if name not in SCHEMAS:
        return read_parquet(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw files from its table, falling back to its raw file directory."""
    fs = FileSystem(spark, str(data_dir))
    feed_dir = join_path(data_dir, feed.name)
    if not fs.exists(_table_path(data_dir, feed.name)) and fs.exists(feed_dir):
        return read_deliveries(spark, feed_dir)
    return read_table(spark, data_dir, feed.name).toDF(*_RAW_FILE_COLUMNS)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream an input table's Parquet files in micro-batches of about ``batch_bytes``."""
    # Using a glob lets the path refer to either a single file or a directory.
    pattern = join_path(escape_glob(str(data_dir)), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, batch_bytes: int
) -> DataFrame:
    """Stream a feed's raw files from its table.

    A raw file directory is not supported because its ``file_id`` values change as files arrive.
    """
    table_path = _table_path(data_dir, feed.name)
    if not FileSystem(spark, str(data_dir)).exists(table_path):
        raise MissingInputError(
            f"a stream needs the table {table_path}, not a folder of files"
        )
    return stream_table(spark, data_dir, feed.name, batch_bytes).toDF(
        *_RAW_FILE_COLUMNS
    )


def require_inputs(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise ``MissingInputError`` listing any inputs that are missing from ``data_dir``."""
    fs = FileSystem(spark, str(data_dir))
    feed_names = {feed.name for feed in FEEDS}
    missing = [
        name
        for name in names
        if not fs.exists(_table_path(data_dir, name))
        and not (name in feed_names and fs.exists(join_path(data_dir, name)))
    ]
    if missing:
        raise MissingInputError(f"{data_dir} lacks the inputs {missing}")


def _table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")
