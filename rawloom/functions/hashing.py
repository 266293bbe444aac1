"""Content hash of raw rows: SHA-256 over the business values, lineage left out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lineage columns that never take part in a row's content hash (matched ignoring case).
LINEAGE_COLUMNS = ("etl_id", "file_id", "is_deleted", "row_hash")

HASH_SEPARATOR = "||"
NULL_TEXT = "NULL"


def hash_columns(columns: list[str]) -> list[str]:
    """Business columns of a raw table, sorted by code point (upper case first)."""
    return sorted(c for c in columns if c.lower() not in LINEAGE_COLUMNS)


def row_hash_expr(columns: list[str]) -> Column:
    """SHA-256 (lower-case hex) of the business values joined by '||', NULL written 'NULL'.

    ``columns`` may be the full column list; lineage columns are removed and the rest
    sorted, so column order and lineage values never change the hash.
    """
    cols = hash_columns(columns)
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_TEXT)) for c in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)
