"""Expected end-to-end job outputs, computed record by record in plain Python."""

import math
import statistics

from tests.support.brute_force import MISSING_TOKENS, valid_records, parse_iso_date


def price_and_revenue(
    coffee_type: str | None, units: int | None
) -> tuple[float, float | None]:
    price = {"Espresso": 3.5}.get(coffee_type, 4.89)
    return price, None if units is None else units * price


def count_thresholds_reached(value: float | None, thresholds: tuple[int, int]) -> int:
    """Count the thresholds a value meets or exceeds. Null and NaN meet all of them."""
    return sum(value is None or not value < threshold for threshold in thresholds)


def weight_class(height: float | None, weight: float | None) -> str:
    class_index = max(
        count_thresholds_reached(height, (165, 180)),
        count_thresholds_reached(weight, (65, 75)),
    )
    return ("LightWeight", "Middleweight", "HeavyWeight")[class_index]


def coffee_revenue(data_dir: str) -> list[tuple]:
    records = valid_records(data_dir, "coffee_csv")
    sales = [
        (day, day, coffee_type, 7 if day == "1" else units)
        for _, _, day, coffee_type, units in records
    ]
    if all(label != "1" for label, *_ in sales):
        sales.append(("1", None, None, 7))
    return [
        (pos, *sale, *price_and_revenue(*sale[2:])) for pos, sale in enumerate(sales)
    ]


def classified_bios(data_dir: str) -> list[tuple]:
    classified = []
    for record in valid_records(data_dir, "bios_csv"):
        *_, height, weight, _ = record
        height_band = ("Short", "Average", "Tall")[
            count_thresholds_reached(height, (165, 180))
        ]
        classified.append((*record, height_band, weight_class(height, weight)))
    return classified


def exported_bios(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the exported records, as read back, and those quarantined for malformed dates."""
    exported, quarantined = [], []
    for file_id, record_no, *values in valid_records(data_dir, "bios_csv"):
        _, name, born_date, *_ = values
        try:
            parsed_date = parse_iso_date(born_date)
        except ValueError:
            quarantined.append(
                (file_id, record_no, "malformed_date", "born_date", born_date)
            )
            continue
        first_name = (name or "").partition(" ")[0]
        exported.append(
            (
                *values,
                None if first_name in MISSING_TOKENS else first_name,
                parsed_date,
                parsed_date and parsed_date.year,
            )
        )
    return exported, quarantined


def trimmed_outliers(values: dict[int, float | None]) -> list[tuple]:
    """Return ``(key, value, round_no)`` for each outlier removed by iterative 3-sigma trimming."""
    remaining = {
        key: value
        for key, value in values.items()
        if value is not None and math.isfinite(value)
    }
    outliers, round_no = [], 0
    while len(remaining) > 1:
        round_no += 1
        mean, std = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outlier_keys = [
            key for key, value in remaining.items() if abs(value - mean) > 3 * std
        ]
        if not outlier_keys:
            break
        outliers += [(key, remaining.pop(key), round_no) for key in outlier_keys]
    return outliers
