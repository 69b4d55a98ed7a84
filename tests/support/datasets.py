"""Small input datasets covering edge cases. All names, notes and files are synthetic."""

import csv
import datetime as dt
import io
import math
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.catalog import BIOS_FEED, COFFEE_FEED, WORKBOOK_FEED
from tests.support.workbooks import (
    ERROR_CELL,
    STYLED_BLANK,
    RawCell,
    build_workbook,
    build_zip,
)

BOM = "\N{BYTE ORDER MARK}"
DAYS = ["Sunday", "Monday", "Tuesday", "monday", " Monday", "Sun", "", "NA", None]
# The last two values sort differently by code point than by UTF-16 code unit.
DRINKS = ["Espresso"] * 5 + [
    "espresso",
    "Espresso ",
    "Latte",
    'Mocha, "iced"',
    "a\r\nb",
    "\\",
    "",
]
DRINKS += [None, "\N{FULLWIDTH LATIN CAPITAL LETTER L}atte", "\N{ICE CUBE} Latte"]
UNITS = [12] * 8 + [None, None, 0, -3, 1, 7, 25, 40, 99, 10**12]
NAMES = [
    "Ahmet Test",
    "Ahmet",
    "Ahmetov Test",
    " Ahmet",
    "Ahmet\tTest",
    "ahmet test",
    "Al  Jesus ",
]
NAMES += [
    "",
    "x\nMohammad",
    "Ng",
    "Ng\n",
    "Lynn Byrd",
    "Gül Öz",
    "Gu\N{COMBINING DIAERESIS}l",
]
NAMES += ["NA Test", "Ж\N{NO-BREAK SPACE}Ж Ж", None]
DATES = [
    "1990-05-17",
    "1875-03-02",
    "2000-02-29",
    "1900-02-29",
    "0001-01-01",
    "0000-01-01",
    "",
]
DATES += [
    "9999-12-31",
    "1582-10-10",
    "2018-11-04",
    "17.05.1990",
    "31/12/1969",
    "03/04/1990",
    None,
]
DATES += [
    "1990/05/17",
    "31.04.1990",
    "1990",
    " 1990-05-17",
    "1990-05-17\n",
    "1990-5-17",
]
DATES += ["\N{ARABIC-INDIC DIGIT ONE}990-05-17"]
HEIGHTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.8, 1800.0]
HEIGHTS += [164.9, 165.0, 180.0, 220.0, 221.0]
WEIGHTS = [None, math.nan, math.inf, 0.0, 64.9, 65.0, 75.0, 90.0, 130.0, 131.0, 310.0]
TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", word',
    '"',
    "back\\slash\\",
    "one\ntwo",
    "one\r\ntwo",
]
TEXTS += ["lone\rreturn", "NA", "#note", "\t", "\n", "long " * 3000]
NUMBER_TEXTS = [
    "7",
    " 8 ",
    "+9",
    "-10",
    "007",
    "",
    "NA",
    "nan",
    "1.5",
    "1e3",
    ".5",
    "3d",
    "1,200",
]
NUMBER_TEXTS += [
    " ",
    "\t4",
    "4\n",
    "\N{ARABIC-INDIC DIGIT THREE}",
    str(2**63 - 1),
    str(2**63),
]
NUMBER_TEXTS += ["Infinity", " NA"]
FILTERS = [
    None,
    "",
    "height_cm>180",
    "height_cm>180",
    'name == "" and weight_kg <= 75.0',
]
FILTERS += [
    'name>="Ahmet Test"and height_cm<165',
    'born_city == "This and That"',
    "Height_cm > 1",
]
FILTERS += [
    "name > 5",
    "height_cm > 1 and",
    'name == "open',
    f"athlete_id == {2**53 + 1}",
]
FILTERS += ["weight_kg > -0.5"]

RESULT_COLUMNS = list(WORKBOOK_FEED.columns)
VALID_RESULT_ROW = [
    5,
    1912,
    "Summer",
    "Rowing",
    "Pairs & Fours",
    "TUR",
    None,
    3,
    False,
    "Bronze",
    dt.date(1912, 7, 6),
]


def make_result_row(**overrides: object) -> list:
    """Return a valid results sheet row with the given column overrides applied."""
    return list((dict(zip(RESULT_COLUMNS, VALID_RESULT_ROW)) | overrides).values())


def csv_text(
    rows: list[list], line_terminator: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Serialize rows to CSV with the standard library writer."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def write_tables(data_dir: Path, tables: dict[str, pa.Table], n_files: int = 3) -> str:
    """Write each table as a directory of Parquet part files."""
    for table_name, table in tables.items():
        for part_index in range(n_files):
            write_file(
                data_dir,
                table_name,
                part_index,
                table.take(pa.array(range(part_index, len(table), n_files), "int64")),
            )
    return str(data_dir)


def write_file(
    data_dir: Path, table_name: str, part_index: int, table: pa.Table
) -> None:
    """Write one Parquet part file to a table's directory."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, data_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet"
    )


@cache
def awkward_tables() -> dict[str, pa.Table]:
    """Build an edge-case table for every input, keyed by table name."""
    rng = random.Random(7)
    sale_ids = _ids(rng, 1200)
    athlete_ids = [None, 2**53, 2**53 + 1, *range(400)]
    row_id_pool = (
        [None] * 20
        + [sale_ids[0]] * 100
        + sale_ids[:150]
        + list(range(10**6, 10**6 + 30))
    )
    edits = _make_random_table(
        rng,
        edit_id=_ids(rng, 900),
        row_id=row_id_pool,
        units_sold=UNITS,
        edited_at=[dt.datetime(2023, 1, day) for day in range(1, 5)],
    )
    return {
        "coffee": _make_random_table(
            rng,
            row_id=sale_ids,
            day_name=[*DAYS, "Friday"],
            coffee_type=DRINKS,
            units_sold=UNITS,
            shop_id=[None, 1, 1, 1, 2, 3] * 60 + list(range(10, 90)),
            sold_at=[
                None,
                dt.datetime(2018, 11, 4),
                dt.datetime(2024, 2, 29, 23, 59, 59, 999_999),
            ],
        ),
        "coffee_edits": pa.concat_tables([edits, edits.slice(1, 100)]),
        "coffee_lookups": _make_random_table(
            rng, request_id=_ids(rng, 900), row_id=row_id_pool
        ),
        "bios": _make_bios(rng, athlete_ids),
        "results": _make_results(rng, athlete_ids),
        "saved_filters": pa.table(
            {"filter_id": range(len(FILTERS)), "filter_text": FILTERS}
        ),
        "coffee_csv": _make_csv_files(
            rng, COFFEE_FEED.columns, {"Day": DAYS, "Coffee Type": DRINKS}
        ),
        "bios_csv": _make_csv_files(
            rng,
            BIOS_FEED.columns,
            {
                "name": NAMES,
                "born_date": DATES,
                "born_country": ["TUR", "TUR", "tur", None],
            },
        ),
        "workbooks": _make_workbooks(),
        "documents": _make_random_table(
            rng, doc_id=_ids(rng, 60), text=TEXTS, lang=["en", "", None, "NA"]
        ),
        "lineitem": _make_random_table(
            rng, l_orderkey=_ids(rng, 900), l_tax=HEIGHTS, l_returnflag=["R"]
        ),
    }


def _ids(rng: random.Random, n: int) -> list[int]:
    ids = [-(2**63), 2**53, 2**53 + 1, 2**63 - 1, *rng.sample(range(-50, 5 * n), n - 4)]
    return rng.sample(ids, n)


def _make_random_table(rng: random.Random, **column_values: list) -> pa.Table:
    """Build a table using the first column as given and sampling the others with replacement."""
    (key_column, ids), *other_columns = column_values.items()
    return pa.table(
        {
            key_column: ids,
            **{name: rng.choices(values, k=len(ids)) for name, values in other_columns},
        }
    )


def _make_bios(rng: random.Random, athlete_ids: list) -> pa.Table:
    table = _make_random_table(
        rng,
        row_id=_ids(rng, 901),
        athlete_id=athlete_ids,
        name=NAMES,
        born_date=DATES,
        born_city=["This and That", "", None],
        born_country=["TUR", "TUR", "TUR", "tur", "TUR ", "", None] * 40
        + [f"Q{n}" for n in range(60)],
        notes=TEXTS,
    )
    z_scores = [rng.gauss(0, 1) for _ in range(len(table))]
    heights = [rng.choice(HEIGHTS + [round(176 + 10 * z, 1)] * 40) for z in z_scores]
    weights = [
        rng.choice(WEIGHTS + [round(rng.gauss(72 + 9 * z, 5), 1)] * 30)
        for z in z_scores
    ]
    return table.add_column(6, "height_cm", [heights]).add_column(
        7, "weight_kg", [weights]
    )


def _make_results(rng: random.Random, athlete_ids: list) -> pa.Table:
    return _make_random_table(
        rng,
        athlete_id=rng.choices([3] * 200 + [-1, -2, None] * 10 + athlete_ids, k=600),
        discipline=["Rowing", "rowing", "", None],
        medal=["Gold", "", None, None],
        held_on=[dt.date(1, 1, 1), dt.date(1889, 8, 2), None],
    )


def _make_csv_files(
    rng: random.Random, column_types: dict[str, str], string_pools: dict[str, list]
) -> pa.Table:
    numeric_pool = NUMBER_TEXTS + ["185"] * 10 * len(column_types)

    def make_rows(header: list[str], n_records: int) -> list[list]:
        pools = [
            (
                numeric_pool
                if column_types.get(name, "string") != "string"
                else string_pools.get(name, TEXTS)
            )
            for name in header
        ]
        records = [
            [rng.choice(pool) for pool in pools] + ["extra"] for _ in range(n_records)
        ]
        field_counts = [len(header)] * 12 + [0, 1, len(header) - 1, len(header) + 1]
        return [header, *(record[: rng.choice(field_counts)] for record in records)]

    columns = list(column_types)
    files = [
        csv_text(make_rows(columns, 4500 if len(columns) < 4 else 300)),
        BOM + csv_text(make_rows(columns[::-1], 40), "\n", csv.QUOTE_ALL).rstrip("\n"),
        "\n\r\n"
        + csv_text(make_rows(["Remark", *columns, columns[-1], "a,b", ""], 40)),
        csv_text([columns]),
        csv_text(
            [
                [*columns, "Flag", "Code", "Void"],
                [None] * len(columns) + ["TRUE", "1d", "NA"],
            ]
        ),
        csv_text([columns, [None] * (len(columns) + 1)]),
        csv_text(make_rows([name.upper() for name in columns], 5)),
        csv_text(make_rows(columns[:-1], 5)),
        "",
        BOM + "\r\n\n",
    ]
    files.append(files[1])
    file_names = [f"sent/{i % 7}.csv" for i in range(len(files))]
    return pa.table(
        {"file_id": _ids(rng, len(files)), "file_name": file_names, "csv_text": files}
    )


def _make_workbooks() -> pa.Table:
    rich_text_cell = RawCell(
        't="inlineStr"',
        "<is><r><t>Ro</t></r><r><t>wing</t></r><rPh><t>hint</t></rPh></is>",
    )
    edge_case_rows = [
        RESULT_COLUMNS,
        make_result_row(
            athlete_id=2**53 + 1, discipline=rich_text_cell, team=" padded "
        ),
        [],
        [STYLED_BLANK],
        make_result_row(place="DNF"),
        make_result_row(
            place=RawCell("", "<f>1+1</f><v>2.0</v>"),
            medal=RawCell('t="str"', "<f>A1</f><v>Gold</v>"),
        ),
        make_result_row(place="NA", tied=ERROR_CELL, season="", held_on=STYLED_BLANK),
        make_result_row(place=1.5),
        make_result_row(games_year=2**31),
        make_result_row(country=7),
        make_result_row(tied=1),
        make_result_row(athlete_id="5"),
        make_result_row(held_on="1912-07-06"),
        [*make_result_row(), "beyond the header"],
        [None, 1920],
    ]
    valid_workbook = build_workbook(
        {"results": [RESULT_COLUMNS, VALID_RESULT_ROW, VALID_RESULT_ROW]}
    )
    reordered = [
        ["place", "note", *RESULT_COLUMNS[::-1]],
        [9, 1, *VALID_RESULT_ROW[::-1]],
    ]
    files = {
        9: (
            "a.xlsx",
            build_workbook(
                {
                    "results draft": [RESULT_COLUMNS, VALID_RESULT_ROW],
                    "results": edge_case_rows,
                }
            ),
        ),
        2: ("a.xlsx", valid_workbook),
        3: ("b.xlsx", valid_workbook),
        4: ("b.xlsx", build_workbook({"results": [RESULT_COLUMNS]})),
        5: (
            "c.xlsx",
            build_workbook({"results": reordered, "about": []}, date1904=True),
        ),
        6: ("c.xlsx", valid_workbook[: len(valid_workbook) // 2]),
        7: ("c.xlsx", build_workbook({"Results": [RESULT_COLUMNS, VALID_RESULT_ROW]})),
        8: (
            "c.xlsx",
            build_workbook({"results": [RESULT_COLUMNS[1:], VALID_RESULT_ROW[1:]]}),
        ),
        10: ("d.xlsx", b""),
        11: ("d.xlsx", build_zip({"readme.txt": "not a workbook"})),
        12: ("e.xlsx", build_workbook({"results": []})),
        13: (
            "f.xlsx",
            build_workbook(
                {
                    "results": [RESULT_COLUMNS]
                    + [make_result_row(place=n) for n in range(4100)]
                }
            ),
        ),
    }
    file_names, contents = zip(*files.values())
    return pa.table(
        {"file_id": list(files), "file_name": file_names, "xlsx_bytes": contents}
    )
