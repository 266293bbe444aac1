"""The soft-delete flag of raw history tables, read as text or boolean in any letter case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG_NAME = "is_deleted"


def find_column(df: DataFrame, name: str) -> str | None:
    """The actual spelling of a column matched ignoring case, or None."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def flag_column(df: DataFrame) -> str | None:
    """The delete-flag column of a raw table (``IS_DELETED``, ``is_deleted``...), if any."""
    return find_column(df, FLAG_NAME)


def active_expr(flag: Column) -> Column:
    """True exactly when the flag is 'false' in any letter case (or boolean false).

    'true', NULL and any other text are not active; surrounding white space is not ignored.
    """
    return F.coalesce(F.lower(flag.cast("string")) == F.lit("false"), F.lit(False))


def deleted_expr(flag: Column) -> Column:
    """The flag as boolean: false for 'false', true for 'true' (any case), else NULL."""
    t = F.lower(flag.cast("string"))
    return F.when(t == "false", F.lit(False)).when(t == "true", F.lit(True))
