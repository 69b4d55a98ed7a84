"""Business rules shared by batch and streaming jobs: pricing, edits and athlete classification.

Each rule has a DuckDB equivalent, used to build the SQL statements that accompany the jobs.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.classify import band, classify, where
from tablewright.functions.dates import ISO_DATE, is_malformed_date, to_datetime
from tablewright.functions.names import ColumnOrName, col
from tablewright.functions.text import first_token
from tablewright.operators.edits import EditLog
from tablewright.sources.quarantine import get_first_error, build_value_error

# The flat price for all drinks, and the per-drink prices that replace it.
FLAT_PRICE = 4.99
ESPRESSO = "Espresso"
ESPRESSO_PRICE = 3.50
OTHER_PRICE = 4.89

# Exclusive upper bounds in cm. The last band is unbounded.
HEIGHT_LIMITS = (165, 180)
HEIGHT_LABELS = ("Short", "Average", "Tall")

# Exclusive upper bounds as (cm, kg). The last class is unbounded.
CLASS_LIMITS = ((165, 65), (180, 75))
CLASS_LABELS = ("LightWeight", "Middleweight", "HeavyWeight")

MEASURES = ("height_cm", "weight_kg")

# Each edit sets units_sold for one sale. The latest edit applies; ties go to the highest edit_id.
SALE_EDITS = EditLog(
    label="row_id", column="units_sold", order=("edited_at", "edit_id")
)


def price(coffee_type: ColumnOrName = "coffee_type") -> Column:
    """Return ``ESPRESSO_PRICE`` for an exact espresso match, else ``OTHER_PRICE`` (even for null)."""
    return where(col(coffee_type) == ESPRESSO, ESPRESSO_PRICE, OTHER_PRICE)


def build_pricing_columns() -> dict[str, Column]:
    """Build the ``price`` and unrounded ``revenue`` columns. Revenue is null if units are null."""
    unit_price = price()
    return {"price": unit_price, "revenue": F.col("units_sold") * unit_price}


def build_sales_aggregates() -> list[Column]:
    """Build the aggregates used to compute revenue. Integers keep the sums order-independent."""
    units = F.coalesce("units_sold", F.lit(0))
    return [
        F.count("*").alias("n_sales"),
        F.sum(units).alias("total_units"),
        F.sum(where(F.col("coffee_type") == ESPRESSO, units, 0)).alias(
            "espresso_units"
        ),
    ]


def compute_amount(units: ColumnOrName, unit_price: float) -> Column:
    """Multiply units by the unit price, returning a decimal that is exact to the cent."""
    return col(units) * F.lit(Decimal(f"{unit_price:.2f}"))


def total_revenue() -> Column:
    """Compute exact revenue from :func:`build_sales_aggregates` using per-drink prices."""
    other_units = F.col("total_units") - F.col("espresso_units")
    return compute_amount("espresso_units", ESPRESSO_PRICE) + compute_amount(
        other_units, OTHER_PRICE
    )


def first_name() -> Column:
    """Extract the part of ``name`` before the first space."""
    return first_token("name")


def birth_datetime() -> Column:
    """Parse the ISO birth date as a midnight timestamp, or null if missing or malformed."""
    return to_datetime("born_date", ISO_DATE, strict=False)


def has_malformed_birth_date() -> Column:
    """Check whether the birth date is present but not a valid date-only ISO string."""
    return is_malformed_date("born_date", ISO_DATE)


def validate_birth_date() -> Column:
    """Return a biography's quarantine columns, which are null unless its birth date is malformed."""
    date_error = build_value_error(
        "malformed_date", "born_date", text_column="born_date"
    )
    return get_first_error([(has_malformed_birth_date(), date_error)])


def height_category(missing_label: str | None = None) -> Column:
    """Return the height band. Missing heights get ``missing_label`` if set, else the last band."""
    return band("height_cm", HEIGHT_LIMITS, HEIGHT_LABELS, missing_label)


def category(
    missing_label: str | None = None, weight: ColumnOrName = "weight_kg"
) -> Column:
    """Return the weight class. Missing values get ``missing_label`` if set, else the last class."""
    return classify(["height_cm", weight], CLASS_LIMITS, CLASS_LABELS, missing_label)


def build_category_columns(missing_label: str | None = None) -> dict[str, Column]:
    """Build the :func:`height_category` and :func:`category` columns, keyed by those names."""
    return {
        "height_category": height_category(missing_label),
        "category": category(missing_label),
    }


PRICE_SQL = "(CASE WHEN coffee_type = 'Espresso' THEN 3.50 ELSE 4.89 END)"

LATEST_EDITS_SQL = """
SELECT * FROM coffee_edits WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1
"""

FIRST_NAME_SQL = "string_split(name, ' ')[1]"

BIRTH_DATETIME_SQL = """
(CASE WHEN regexp_full_match(born_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND born_date >= '0001'
      THEN try_strptime(born_date, '%Y-%m-%d') END)
"""

HEIGHT_CATEGORY_SQL = """
(CASE WHEN height_cm < 165 THEN 'Short' WHEN height_cm < 180 THEN 'Average' ELSE 'Tall' END)
"""

CATEGORY_SQL = """
(CASE WHEN height_cm < 165 AND weight_kg < 65 THEN 'LightWeight'
      WHEN height_cm < 180 AND weight_kg < 75 THEN 'Middleweight' ELSE 'HeavyWeight' END)
"""
