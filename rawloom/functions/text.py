"""Rendering typed values as the text that raw tables store, and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that a spreadsheet load treats as missing values (exact, case-sensitive).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def is_missing(c: Column, tokens: list[str] | None = None) -> Column:
    """True when a text value is NULL or exactly one of the missing-value tokens."""
    toks = MISSING_TOKENS if tokens is None else tokens
    return c.isNull() | c.isin(*toks)


def unify_missing(c: Column, null_text: str | None = None, tokens: list[str] | None = None) -> Column:
    """Replace NULL and missing-value tokens by ``null_text`` (NULL by default)."""
    replacement = F.lit(null_text).cast("string")
    return F.when(is_missing(c, tokens), replacement).otherwise(c)


def _large_whole_number(c: Column) -> Column:
    """Shortest text of a double from 1e16 to 9e18, rounded from its exact digits; neighbours lie at most 1,024 apart."""
    exact = F.when(F.abs(c).between(1e16, 9e18), c).cast("bigint")
    units = (10_000, 1000, 100, 10)
    rounded = [(exact + F.when(exact < 0, -unit // 2).otherwise(unit // 2)).cast("bigint") for unit in units]
    rounded = [r - r % unit for r, unit in zip(rounded, units)]
    best = F.coalesce(*[F.when(r.cast("double") == c, r) for r in rounded], exact)
    return F.concat(best.cast("string"), F.lit(".0"))


def _without_exponent(s: Column) -> Column:
    """'1.0E-4' as '0.0001' and '1.2345E7' as '12345000.0'."""
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, "[-.]", ""), "(?<=.)0+$", "")
    point = exp + F.lit(1)  # digits before the decimal point
    ndig = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - ndig), F.lit(".0"))
    split = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, ndig))
    plain = F.when(point <= 0, small).when(point >= ndig, whole).otherwise(split)
    return F.concat(F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit("")), plain)


def _plain_double(c: Column) -> Column:
    """Shortest round-trip text of a double, written without exponent.

    Spark prints doubles with an exponent outside [1e-3, 1e7), and some Java versions print digits too
    many, as 9.999999999999999E22 for 1e23. NaN and infinities keep Spark's spelling.
    """
    printed = c.cast("string")
    shorter = [F.format_string(f"%.{digits}E", c) for digits in (0, 14, 15, 16)]
    shortest = F.coalesce(*[F.when(text.try_cast("double") == c, text) for text in shorter], printed)
    # As a one-element array, so that the text is built once and not wherever it is used.
    plain = F.element_at(F.transform(F.array(shortest), _without_exponent), 1)
    good = F.isnan(c) | (F.abs(c) == float("inf")) | ~printed.contains("E") & (F.length(printed) < 16)
    return F.when(good, printed).when(F.abs(c).between(1e16, 9e18), _large_whole_number(c)).otherwise(F.coalesce(plain, printed))


def render_text(c: Column, dtype: T.DataType) -> Column:
    """Render a typed column as raw-table text.

    Dates as 'YYYY-MM-DD', timestamps as 'YYYY-MM-DD HH:MM:SS', integers as digits,
    decimals with their scale ('1234.50'), doubles in shortest plain form with at least
    one digit after the point, booleans 'True'/'False', strings unchanged. NULL stays NULL.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_double(c.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")
