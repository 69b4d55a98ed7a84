"""End-to-end jobs that ingest and transform the source files.

Every job loads its feeds first, quarantining invalid files and records with a reason under
``<output_dir>/loaded/<feed>``. Redelivered files and records are not deduplicated.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import (
    BIOS_FEED,
    COFFEE_FEED,
    FEEDS,
    SALE_COLUMN_MAPPING,
    WORKBOOK_FEED,
    read_feed,
    read_table,
    require_inputs,
)
from tablewright.functions.classify import where
from tablewright.functions.dates import year
from tablewright.operators.columns import (
    LABEL,
    POS,
    assign,
    drop,
    present,
    rename,
    select,
)
from tablewright.operators.labels import set_cells_in_order, set_labels
from tablewright.operators.positions import head_per_group, keep_renumbered, sort_values
from tablewright.operators.profile import info
from tablewright.plans.athlete_search import matches_country_name_and_height
from tablewright.plans.run import Run
from tablewright.sources.csv_files import DATE_FORMAT
from tablewright.sources.feeds import RECORD_KEY_COLUMNS, Feed, get_file_sizes
from tablewright.sources.quarantine import PART, RECORDS


def coffee_revenue(run: Run) -> DataFrame:
    """Load sales in file order, label them by day, upsert one cell, and add price and revenue.

    The upsert targets the label ``1``, so it appends a row unless a day name has that value.
    """
    sales = set_labels(_load_sales_feed(run), "day_name")
    # An appended row has no source file, and its null file_id sorts last.
    sales = set_cells_in_order(sales, RECORD_KEY_COLUMNS, 1, "units_sold", 7)
    sales = assign(sales, {"price": rules.FLAT_PRICE, "new_price": rules.price()})
    sales = assign(
        drop(sales, "price"), {"revenue": F.col("units_sold") * F.col("new_price")}
    )
    sales = rename(sales, {"new_price": "price"})
    return present(sales, POS, LABEL, *SALE_COLUMN_MAPPING.values(), "price", "revenue")


def classified_bios(run: Run) -> DataFrame:
    """Load the biography feed and add height band and weight class columns."""
    return assign(run.load(BIOS_FEED).records, rules.build_category_columns())


def export_bios(run: Run, name: str) -> DataFrame:
    """Export the biography feed to CSV, enriched with first name and birth timestamp.

    Records with a malformed birth date go to the ``malformed_dates`` output instead. Returns the
    records read back from the export, with the birth year added.
    """
    bios = run.load(BIOS_FEED).records
    is_malformed = rules.has_malformed_birth_date()
    malformed = bios.where(is_malformed).select(
        *RECORD_KEY_COLUMNS, rules.validate_birth_date()
    )
    derived_columns = {
        "first_name": rules.first_name(),
        "birth_datetime": rules.birth_datetime(),
    }
    enriched = assign(
        drop(bios.where(~is_malformed), *RECORD_KEY_COLUMNS), derived_columns
    )

    run.save("malformed_dates", lambda: malformed)
    exported = run.save_csv(name, lambda: enriched, DATE_FORMAT)
    return assign(exported, {"born_year": year("birth_datetime")})


def coffee_revenue_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the coffee files, label the sales by day, upsert one cell, and add price and revenue."""
    return coffee_revenue(Run.start(spark, data_dir, output_dir))


def coffee_ranking_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the coffee files and rank sales by descending units, then coffee type and file order."""
    sales = _load_sales_feed(Run.start(spark, data_dir, output_dir))
    ranked = sort_values(
        sales,
        ["units_sold", "coffee_type"],
        [False, True],
        RECORD_KEY_COLUMNS,
        "sort_pos",
    )
    return select(ranked, "sort_pos", *sales.columns)


def bios_search_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the biography files and filter by birth country, name and height.

    Each row is labelled with its position before filtering.
    """
    bios = Run.start(spark, data_dir, output_dir).load(BIOS_FEED).records
    return present(
        keep_renumbered(bios, matches_country_name_and_height(), RECORD_KEY_COLUMNS),
        LABEL,
        *bios.columns,
    )


def bios_classify_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the biography files and assign each athlete a height band and a weight class."""
    return classified_bios(Run.start(spark, data_dir, output_dir))


def bios_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, enrich and export the biographies, overwriting any previous export."""
    return export_bios(Run.start(spark, data_dir, output_dir), "bios_export_job")


def workbook_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``results`` sheet of every workbook into one typed table."""
    return Run.start(spark, data_dir, output_dir).load(WORKBOOK_FEED).records


def workbook_preview_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the workbooks and return the first five valid records of each, with global positions."""
    results = workbook_load_job(spark, data_dir, output_dir)
    return present(
        head_per_group(results, "file_id", "record_no"), POS, *results.columns
    )


def feeds_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three feeds and report on every source file, including empty and duplicate files.

    The file-level status is ``rejected`` or ``loaded``. Valid and invalid record counts come from
    the written output. ``<output_dir>/files/<feed>`` stores the name and size of each ``file_id``.
    """
    require_inputs(spark, data_dir, [feed.name for feed in FEEDS])
    run = Run.start(spark, data_dir, output_dir)
    return reduce(
        DataFrame.unionByName, [_build_load_report(run, feed) for feed in FEEDS]
    )


def results_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the competition results using the schema stored in their Parquet files."""
    return read_table(spark, data_dir, "results")


RESULTS_LOAD_JOB_SQL = "SELECT * FROM results"


def inputs_inspect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, types and non-null counts of the four inputs, using valid records only.

    This job is read-only and scans each input once.
    """
    inputs = {"results": results_load_job(spark, data_dir)}
    for feed in FEEDS:
        inputs[feed.name] = drop(
            feed.records(read_feed(spark, data_dir, feed)), *RECORD_KEY_COLUMNS
        )
    profiles = [
        info(df).select(F.lit(name).alias("input_name"), "*")
        for name, df in inputs.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _load_sales_feed(run: Run) -> DataFrame:
    return rename(run.load(COFFEE_FEED).records, SALE_COLUMN_MAPPING)


def _build_load_report(run: Run, feed: Feed) -> DataFrame:
    # Reuse one file listing for both outputs: a file arriving between listings would shift the IDs.
    source_files = read_feed(run.spark, run.data_dir, feed)
    file_sizes = run.save(f"files/{feed.name}", lambda: get_file_sizes(source_files))
    loaded = run.load(feed, source_files).table
    is_valid = F.col(PART) == RECORDS
    is_record = F.col("record_no").isNotNull()
    counts = loaded.groupBy("file_id").agg(
        F.bool_or(~is_record).alias("is_rejected"),
        F.count_if(is_valid).alias("n_good"),
        F.count_if(is_record & ~is_valid).alias("n_bad"),
    )
    return file_sizes.join(counts, "file_id", "left").select(
        F.lit(feed.name).alias("feed"),
        *file_sizes.columns,
        where(F.col("is_rejected"), "rejected", "loaded").alias("status"),
        *(F.zeroifnull(name).alias(name) for name in ("n_good", "n_bad")),
    )
