"""Numeric parsing of displayed values and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_PERCENT_TEXT = r"^([+-]?[0-9]+(\.[0-9]+)?)%$"
_FRACTION_TEXT = r"^[0-9]+(\.[0-9]+)?%\s*\(\s*[0-9]+\s*/\s*([0-9]+)\s*\)$"
_PLAIN_OR_PERCENT = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)%?\s*$"
_FRACTION_PADDED = r"^\s*[0-9]+(?:\.[0-9]+)?%\s*\(\s*[0-9]+\s*/\s*([0-9]+)\s*\)\s*$"


def int_text(value: Column) -> Column:
    """Optional sign and digits to int; anything else (``-``, blanks, overflow) is null."""
    return F.when(value.rlike(_INT_TEXT), value.try_cast("int"))


def int_text_sql(name: str) -> str:
    """SQL text of :func:`int_text` for column ``name``."""
    return f"CASE WHEN `{name}` RLIKE '{_sql(_INT_TEXT)}' THEN try_cast(`{name}` AS INT) END"


def round_half_up(value: Column, digits: int) -> Column:
    """Round half up after first rounding to 9 decimals, so binary noise such as
    ``1.00499999999`` for 1.005 does not flip the result."""
    return F.round(value.try_cast("decimal(38,9)"), digits).cast("double")


def statistic_value_sql(name: str, kind: str) -> str:
    """SQL text of :func:`statistic_value` for column ``name``.

    Wide projections over dozens of metrics are built from SQL text so Spark
    parses each column once on the JVM side; each value needs two anchored
    regular expressions, one for plain numbers and percentages, one for the
    ``pct (made/attempts)`` form.
    """
    plain = f"nullif(regexp_extract(`{name}`, '{_sql(_PLAIN_OR_PERCENT)}', 1), '')"
    fraction = f"nullif(regexp_extract(`{name}`, '{_sql(_FRACTION_PADDED)}', 1), '')"
    number = f"coalesce({plain}, {fraction})"
    if kind == "int":
        return f"try_cast(nullif(regexp_extract({number}, '{_sql(_INT_TEXT)}', 0), '') AS INT)"
    return f"try_cast({number} AS DOUBLE)"


def round_half_up_sql(expr: str, digits: int) -> str:
    return f"CAST(round(try_cast(({expr}) AS DECIMAL(38,9)), {digits}) AS DOUBLE)"


def _sql(pattern: str) -> str:
    """A Java regex as the body of a SQL string literal (backslashes escaped)."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def statistic_value(value: Column, kind: str) -> Column:
    """A statistic as displayed to a number.

    ``12``, ``1.37`` -> the number; ``55%`` -> 55; ``85% (340/400)`` (space or
    newline before the bracket) -> 400, the attempts; ``-``, blank or other text
    -> null. ``kind`` is ``"int"`` or ``"double"``.
    """
    v = F.regexp_replace(value, r"^\s+|\s+$", "")
    number = (
        F.when(v.rlike(_NUMBER_TEXT), v)
        .when(v.rlike(_PERCENT_TEXT), F.regexp_extract(v, _PERCENT_TEXT, 1))
        .when(v.rlike(_FRACTION_TEXT), F.regexp_extract(v, _FRACTION_TEXT, 2))
    )
    if kind == "int":
        return F.when(number.rlike(_INT_TEXT), number.try_cast("int"))
    return number.try_cast("double")
