"""Identifier cleaning for column and table names taken from spreadsheet headers.

These run on schema metadata (a sheet's header list, a table name), never on data rows,
so plain Python is used; ``ascii_fold_udf`` lifts the fold to a vectorised Spark column
function for tables of names.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NON_WORD = re.compile(r"[^A-Za-z0-9_]")
_UNDERSCORES = re.compile(r"_+")


def fold_ascii(name: str) -> str:
    """Decompose by NFKD and drop every character that is not ASCII."""
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")


def table_identifier(name: str) -> str:
    """Table name rule: fold, replace non-word characters by '_', guard a leading digit.

    No collapsing or stripping: '2024 - Plan' gives '_2024___Plan'.
    """
    out = _NON_WORD.sub("_", fold_ascii(name))
    if out[:1].isdigit():
        out = "_" + out
    return out


def column_identifier(name: str) -> str:
    """Column name rule: fold, replace non-word characters, collapse and strip '_'.

    'Net Sales / Unit' gives 'Net_Sales_Unit'; '%' gives '' (the column is dropped).
    """
    out = _NON_WORD.sub("_", fold_ascii(name))
    return _UNDERSCORES.sub("_", out).strip("_")


def unique_names(names: list[str]) -> list[str | None]:
    """Make cleaned names unique ignoring case, keeping order and case.

    A name already taken gets '_k', k starting at the number of earlier equal names
    (at least 1) and rising until the result is free. An empty name yields None (the
    column is dropped) but still counts as taken, so a later empty one becomes '_1'.
    """
    taken: set[str] = set()
    seen: dict[str, int] = {}
    out: list[str | None] = []
    for base in names:
        key = base.lower()
        earlier = seen.get(key, 0)
        seen[key] = earlier + 1
        if key not in taken:
            name = base
        else:
            k = max(earlier, 1)
            while f"{base}_{k}".lower() in taken:
                k += 1
            name = f"{base}_{k}"
        taken.add(name.lower())
        out.append(name if name != "" else None)
    return out


@F.pandas_udf(T.StringType())
def ascii_fold_udf(s: pd.Series) -> pd.Series:
    """Vectorised NFKD-to-ASCII fold of a column of names (Spark has no built-in)."""
    return s.map(lambda v: fold_ascii(v) if isinstance(v, str) else None)


def table_identifier_col(c):
    """Spark column version of :func:`table_identifier`."""
    folded = F.regexp_replace(ascii_fold_udf(c), r"[^A-Za-z0-9_]", "_")
    return F.regexp_replace(folded, r"^([0-9])", "_$1")
