"""Reading the text of raw tables back as typed values, without rounding or cutting any.

Each function gives NULL for text that is not a value of the type. Spaces around a value are
ignored; any other stray character makes it unreadable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"


def parse_date(text: Column) -> Column:
    """'YYYY-MM-DD', also with ' 00:00:00', or 'YYYY-MM' for the first of the month."""
    t = F.trim(text)
    day = (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"), F.substring(t, 1, 10))
           .when(t.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat(t, F.lit("-01"))))
    return F.when(~day.startswith("0000"), day.try_cast("date"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _exact_text(text: Column, precision: int, scale: int) -> Column:
    """Any number as its significant digits and a power of ten, if these fit the decimal type."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, _NUMBER, i).alias(name) for i, name in
                                       enumerate(("sign", "whole", "fraction", "exponent"), 1))

    def trimmed(p: Column) -> Column:
        padded = F.regexp_replace(F.concat(p["whole"], p["fraction"]), "^0+", "")
        digits = F.regexp_replace(padded, "0+$", "")
        exponent = F.when(p["exponent"] == "", F.lit(0)).otherwise(p["exponent"].try_cast("int")).cast("long")
        power = exponent - F.length(p["fraction"]) + F.length(padded) - F.length(digits)
        return F.struct(p["sign"].alias("sign"), digits.alias("digits"), power.alias("power"))

    def fitting(n: Column) -> Column:
        fits = (n["power"] >= -scale) & (F.length(n["digits"]) + n["power"] <= precision - scale)
        return F.when(n["digits"] == "", F.lit("0")).when(
            fits, F.concat(n["sign"], n["digits"], F.lit("E"), n["power"].cast("string")))

    parts = F.struct(sign, whole, fraction, exponent)
    return F.when(text.rlike(_NUMBER), _with(_with(parts, trimmed), fitting))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """A number that fits ``decimal(precision, scale)`` exactly, written plainly or with an exponent."""
    t = F.trim(text)
    fraction = rf"(\.[0-9]{{1,{scale}}}0*)?" if scale else r"(\.0+)?"
    usual = t.rlike(rf"^[+-]?[0-9]{{1,{precision - scale}}}{fraction}\z")
    return F.when(usual, t).otherwise(_exact_text(t, precision, scale)).try_cast(f"decimal({precision},{scale})")


def parse_long(text: Column) -> Column:
    """A whole number that fits 64 bits; '125.0' is whole too."""
    return parse_decimal(text, 19, 0).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """The nearest double of a number, if it is finite."""
    t = F.trim(text)
    value = F.when(t.rlike(_NUMBER), t).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)
