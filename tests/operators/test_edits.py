import re
from datetime import datetime

from tablewright.catalog import SCHEMAS, read_table
from tablewright.operators.columns import POS
from tablewright.operators.edits import EditLog
from tablewright.plans.sales_edits import corrected_revenue, merge_edits
from tablewright.rules import SALE_EDITS
from tablewright.sources.outputs import Output
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_input_rows,
)

EDIT_LOG = EditLog(label="key", column="Units Sold", order=("at", "no"))


def make_edits_df(table, rows):
    return table(dict(zip(("key", "Units Sold", "at", "no"), zip(*rows))))


def test_merge_matches_applying_edits_sequentially(table):
    sales_df = table(
        {"key": [30, 10, 20], "Units Sold": [3, 1, 2], "day": ["c", "a", "b"]}
    )
    edits_df = make_edits_df(
        table,
        [
            (10, None, 2, 1),
            (10, 8, 1, 2),
            (30, 9, 1, 3),
            (30, 3, 1, 4),
            (30, 3, 1, 4),
            (5, 50, 2, 5),
            (99, 90, 1, 6),
            (99, 91, 3, 7),
            (None, 0, 9, 8),
        ],
    )
    merged_df = EDIT_LOG.merge(sales_df, edits_df)
    assert sorted(
        collect_rows(merged_df.select(POS, *sales_df.columns, "outcome"))
    ) == [
        (0, 10, None, "a", "updated"),
        (1, 20, 2, "b", "kept"),
        (2, 30, 3, "c", "updated"),
        (3, 99, 91, None, "appended"),
        (4, 5, 50, None, "appended"),
    ]
    upserted_df = merged_df.select(sales_df.columns)
    assert_same_rows(
        EDIT_LOG.merge(upserted_df, edits_df).select(sales_df.columns), upserted_df
    )
    assert collect_rows(EDIT_LOG.rejects(edits_df)) == [
        (None, 0, 9, 8, "missing_label")
    ]


def test_edits_are_partially_aggregated_before_shuffle(table):
    plan = get_physical_plan(
        EDIT_LOG.condense(make_edits_df(table, [(1, 1, 1, 1), (1, 2, 2, 2)]))
    )
    assert "partial_max" in plan and "Window" not in plan


def test_merge_without_broadcast_shuffles_target_once(spark, typical_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sales_df, edits_df = (
        read_table(session, typical_dir, name) for name in ("coffee", "coffee_edits")
    )
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput .*",
        get_physical_plan(SALE_EDITS.merge(sales_df, edits_df)),
    )
    assert sum("coffee_type" in exchange for exchange in exchanges) == 1


def test_corrected_revenue_applies_bloom_filter_before_sales_shuffle(
    spark, typical_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(corrected_revenue(session, typical_dir))
    bloom_filter_pattern = r"Filter\nInput .*coffee_type.*\nCondition .*might_contain"
    assert re.search(
        rf"{bloom_filter_pattern}(?s:.*)Exchange\nInput .*coffee_type", plan
    )
    assert "Broadcast" not in plan


def test_corrected_revenue_handles_nulls_duplicates_and_empty_strings(spark, tmp_path):
    edited_at = datetime(2023, 1, 31)
    sales = [
        (1, "Espresso", 1),
        (1, "", 2),
        (2, None, None),
        (3, "Latte", 3),
        (None, "Latte", 4),
    ]
    edits = [(1, 1, 5), (1, 1, 5), (2, 2, 1), (3, None, 9), (4, 8, None)]
    tables = {
        "coffee": [
            (label, None, drink, units, None, None) for label, drink, units in sales
        ],
        "coffee_edits": [(*edit, edited_at) for edit in edits],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(
        corrected_revenue(spark, str(tmp_path)),
        [
            (1, False, "Espresso", 1, 5, 3.5, 14.0),
            (1, False, "", 2, 5, 4.89, 14.67),
            (2, False, None, None, 1, 4.89, 4.89),
            (8, True, None, None, None, 4.89, 0.0),
        ],
    )


def test_merge_rerun_overwrites_table_and_quarantine(spark, awkward_dir, tmp_path):
    first_run_df = merge_edits(spark, awkward_dir, str(tmp_path))
    merge_edits(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        Output(spark, tmp_path / "merged_sales").read_parquet(), first_run_df
    )
    null_key_edits = [
        row
        for row in read_input_rows(awkward_dir, "coffee_edits")
        if row["row_id"] is None
    ]
    quarantine_df = Output(spark, tmp_path / "rejected_edits").read_parquet()
    assert_same_rows(
        quarantine_df, [(*row.values(), "missing_label") for row in null_key_edits]
    )
