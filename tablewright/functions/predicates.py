"""Parse user-supplied predicates such as ``country == "TUR" and height_cm >= 180``.

Spark SQL does the parsing. Because the input is untrusted, each comparison is first validated
against the schema and all other syntax is rejected, so no user-supplied function call, subquery or
cast can run or fail on the cluster. Missing values are handled the same way as in the masks.
"""

import re
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tablewright.errors import PredicateError
from tablewright.functions.missing import is_floating
from tablewright.functions.names import quote_identifier, quote_text

_COMPARISON_PATTERN = re.compile(
    r"""
    (?P<name> `[^`]+` | [^\W\d]\w* ) \s*
    (?P<op> == | != | >= | <= | > | < ) \s*
    (?: (?P<number> [+-]? (?:[0-9]+\.?[0-9]*|\.[0-9]+) (?:[eE][+-]?[0-9]{1,3})? )
      | (?P<string> "[^"\\]*" | '[^'\\]*' ) )
    """,
    re.VERBOSE,
)
_LOGICAL_OPERATOR_PATTERN = re.compile(r"(?:[\s()]|\b(?:and|or|not)\b)*")
_MAX_DECIMAL_DIGITS = 38


def parse_predicate(df: DataFrame, text: str | None) -> Column:
    """Parse ``text`` into a boolean mask over the rows of ``df``.

    A predicate consists of ``column op constant`` comparisons combined with ``and``, ``or``,
    ``not`` and parentheses. Column names must match exactly and need backticks if they contain
    spaces. Numeric columns are compared with numbers and string columns with quoted strings.
    Anything else raises ``PredicateError``.
    """
    remainder, n_comparisons = _COMPARISON_PATTERN.subn(" ", text or "")
    if not n_comparisons or not _LOGICAL_OPERATOR_PATTERN.fullmatch(remainder):
        raise PredicateError(f"malformed predicate: {text!r}")
    sql = _COMPARISON_PATTERN.sub(
        lambda match: _comparison_to_sql(df.schema, **match.groupdict()), text
    )
    try:
        # Without "AND true", Spark would parse a trailing "and" as a column alias.
        mask = F.expr(f"{sql} AND true")
        df.where(mask)
    except AnalysisException as error:
        raise PredicateError(f"malformed predicate: {text!r}") from error
    return mask


def _comparison_to_sql(
    schema: StructType, name: str, op: str, number: str | None, string: str | None
) -> str:
    name = name.strip("`")
    if name not in schema.names:
        raise PredicateError(f"unknown column {name!r}; the table has {schema.names}")
    dtype = schema[name].dataType
    if number and isinstance(dtype, NumericType):
        literal = _number_to_sql(number, dtype)
    elif string and isinstance(dtype, StringType):
        literal = quote_text(string[1:-1])
    else:
        raise PredicateError(
            f"{dtype.simpleString()} column {name!r} cannot be compared with {number or string}"
        )
    column = quote_identifier(name)
    not_missing = f"{column} IS NOT NULL" + (
        f" AND NOT isnan({column})" if is_floating(dtype) else ""
    )
    if op == "!=":
        return f" (NOT ({not_missing} AND {column} == {literal})) "
    return f" ({not_missing} AND {column} {op} {literal}) "


def _number_to_sql(number: str, dtype: NumericType) -> str:
    """Render a decimal literal where possible, as doubles lose precision on 64-bit ids."""
    decimal_literal = format(Decimal(number), "f")
    if is_floating(dtype) or len(decimal_literal) > _MAX_DECIMAL_DIGITS:
        return f"CAST('{number}' AS DOUBLE)"
    return decimal_literal
