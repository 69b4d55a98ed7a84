"""SQL quoting for column names and string literals that may contain spaces, dots or quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_SQL_SPECIAL_CHARS = frozenset("'\"\\$")


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote ``text`` as a SQL literal, hex-encoding it if Spark could unescape or expand it."""
    if _SQL_SPECIAL_CHARS.isdisjoint(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def col(column: ColumnOrName) -> Column:
    """Reference a column by its literal name. A ``Column`` is returned unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column
