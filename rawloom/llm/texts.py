"""Column helpers for words and lines, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawloom.session import checkpoint_dir

#: ASCII white space; a word is a longest run of anything else.
SPACES = " \t\n\u000b\f\r"
SPACE_PATTERN = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def settle(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder and cut its lineage there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
