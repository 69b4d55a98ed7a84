"""Data exploration and preparation on Spark, with well-defined row order and null semantics.

The API consists of plain functions on standard DataFrames and Columns. Prebuilt jobs for the
coffee sales and athlete datasets are in :mod:`tablewright.plans` and :mod:`tablewright.streaming`.
"""

import sys

from pyspark import cloudpickle

from tablewright.functions.callbacks import apply_row, apply_value
from tablewright.functions.classify import band, classify, first_match, where
from tablewright.functions.dates import date_form, is_malformed_date, to_datetime, year
from tablewright.functions.masks import compare, contains, excludes_chars, is_in
from tablewright.functions.names import col
from tablewright.functions.text import element, first_token, split
from tablewright.operators.columns import (
    LABEL,
    POS,
    assign,
    drop,
    present,
    rename,
    select,
    select_ordinals,
)
from tablewright.operators.date_layouts import guess_layouts
from tablewright.operators.edits import EditLog
from tablewright.operators.filters import count_matches, keep, query, screen
from tablewright.operators.labels import (
    default_labels,
    fetch_labels,
    fetch_positions,
    list_labels,
    look_up,
    set_cell_at,
    set_cells,
    set_cells_in_order,
    set_labels,
    slice_default_labels,
    slice_labels,
    slice_labels_in_order,
)
from tablewright.operators.learning import fit_classes, fit_line
from tablewright.operators.ordering import desc
from tablewright.operators.outliers import trim_outliers
from tablewright.operators.positions import (
    arrange,
    head,
    head_per_group,
    keep_renumbered,
    number_rows,
    slice_rows,
    sort_values,
)
from tablewright.operators.profile import (
    count_non_null,
    describe,
    describe_approx,
    distinct_counts,
    frequent_values,
    info,
    shape,
)
from tablewright.operators.quantiles import cut_points
from tablewright.operators.sampling import sample_rows, sample_share
from tablewright.session import build_session
from tablewright.sources.csv_files import csv_writer, read_csv, write_csv
from tablewright.sources.csv_format import CsvFormat
from tablewright.sources.feeds import Feed
from tablewright.sources.folders import read_deliveries
from tablewright.sources.literal import from_rows
from tablewright.sources.outputs import Output
from tablewright.sources.parquet import read_parquet
from tablewright.sources.workbooks import SheetFormat, read_excel

__all__ = [
    "LABEL",
    "POS",
    "CsvFormat",
    "EditLog",
    "Feed",
    "Output",
    "SheetFormat",
    "apply_row",
    "apply_value",
    "arrange",
    "assign",
    "band",
    "build_session",
    "classify",
    "col",
    "compare",
    "contains",
    "count_matches",
    "count_non_null",
    "csv_writer",
    "cut_points",
    "date_form",
    "default_labels",
    "desc",
    "describe",
    "describe_approx",
    "distinct_counts",
    "drop",
    "element",
    "excludes_chars",
    "fetch_labels",
    "fetch_positions",
    "first_match",
    "first_token",
    "fit_classes",
    "fit_line",
    "frequent_values",
    "from_rows",
    "guess_layouts",
    "head",
    "head_per_group",
    "info",
    "is_in",
    "is_malformed_date",
    "keep",
    "keep_renumbered",
    "list_labels",
    "look_up",
    "number_rows",
    "present",
    "query",
    "read_csv",
    "read_deliveries",
    "read_excel",
    "read_parquet",
    "rename",
    "sample_rows",
    "sample_share",
    "screen",
    "select",
    "select_ordinals",
    "set_cell_at",
    "set_cells",
    "set_cells_in_order",
    "set_labels",
    "shape",
    "slice_default_labels",
    "slice_labels",
    "slice_labels_in_order",
    "slice_rows",
    "sort_values",
    "split",
    "to_datetime",
    "trim_outliers",
    "where",
    "write_csv",
    "year",
]

# Pickle task-side Python code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
