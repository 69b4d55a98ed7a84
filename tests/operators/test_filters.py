from tablewright.functions.masks import compare
from tablewright.operators.filters import PREDICATES_PER_SCAN, count_matches, screen
from tablewright.plans import athlete_search
from tests.support.compare import assert_same_rows, get_physical_plan


def test_row_is_returned_once_per_matching_filter(table):
    filters = {"small": compare("x", "<", 3), "positive": compare("x", ">", 0)}
    matched_df = screen(table(x=[0, 1, 5, None]), filters)
    assert_same_rows(
        matched_df, [("small", 0), ("small", 1), ("positive", 1), ("positive", 5)]
    )


def test_count_matches_handles_predicates_over_per_scan_limit(spark, table):
    thresholds = range(PREDICATES_PER_SCAN + 2)
    filters_df = table(
        text=[*(f"id >= {threshold}" for threshold in thresholds), "id >", None]
    )
    expected = [
        (f"id >= {n}", True, max(50 - n, 0), n if n < 50 else None) for n in thresholds
    ]
    expected += [("id >", False, None, None), (None, False, None, None)]
    assert_same_rows(count_matches(spark.range(50), "id", filters_df, "text"), expected)


def test_each_search_scans_input_once(spark, typical_dir):
    for search in (
        athlete_search.screened_athletes,
        athlete_search.saved_filter_counts,
    ):
        assert get_physical_plan(search(spark, typical_dir)).count("bios.parquet") == 1
