"""Missing-value markers of the retail extracts.

Functions here build SQL expression text (``*_sql``) and wrap it in one
``Column``; composing wide projections from text keeps plan construction cheap
on the driver however many columns a table has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values the retail reading rules treat as missing (exact match), besides
# the empty field: the usual spreadsheet and dataframe spellings of "no value".
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _token_list(include_empty: bool) -> str:
    values = ("",) + MISSING_TOKENS if include_empty else MISSING_TOKENS
    return ", ".join(sql_string(v) for v in values)


def is_token_sql(expr: str) -> str:
    return f"({expr} IN ({_token_list(False)}))"


def null_tokens_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ({_token_list(True)}) THEN NULL ELSE {expr} END)"


def is_token(name: str) -> Column:
    """True when the column's text is exactly one of the missing-value tokens."""
    return F.expr(is_token_sql(quote(name)))


def null_tokens(name: str) -> Column:
    """NULL for the empty string and the missing-value tokens, else the text unchanged."""
    return F.expr(null_tokens_sql(quote(name)))


def empty_to_null_sql(expr: str) -> str:
    return f"nullif({expr}, '')"


def empty_to_null(name: str) -> Column:
    """NULL for the empty string only; every other text, tokens included, is kept."""
    return F.expr(empty_to_null_sql(quote(name)))
