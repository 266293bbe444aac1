"""Column operators on a single batch DataFrame (a sheet already lifted into Spark).

The grid-based sheet operators in ``rawloom.operators.sheets`` clean many sheets at once;
these are the same rules for one DataFrame whose columns are header names, as a caller
with its own reader (CSV, an existing table) would use them before a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawloom.functions.hashing import hash_columns, row_hash_expr
from rawloom.functions.names import column_identifier, unique_names
from rawloom.functions.text import is_missing, render_text, unify_missing

_WS_ONLY = r"(?U)^\s+$"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def as_text(df: DataFrame, null_text: str | None = None, tokens: list[str] | None = None) -> DataFrame:
    """Every column as raw-table text, missing-value tokens unified to ``null_text``."""
    return df.select(*[unify_missing(render_text(_q(c), df.schema[c].dataType), null_text, tokens).alias(c)
                       for c in df.columns])


def drop_empty_columns(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Drop columns whose values are all missing, whatever their header.

    One aggregation pass counts non-missing values of every column at once; only the
    counts (one row) reach the driver to decide the projection.
    """
    if not df.columns:
        return df
    counts = df.agg(*[F.count_if(~is_missing(_q(c).cast("string"), tokens)).alias(f"c{i}")
                      for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[i] > 0]
    return df.select(*[_q(c) for c in keep])


def drop_blank_headers(df: DataFrame) -> DataFrame:
    """Drop columns whose name is only white space, or empty."""
    import re

    blank = re.compile(r"^\s*$", re.UNICODE)
    return df.select(*[_q(c) for c in df.columns if not blank.match(c)])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to unique ASCII identifiers by position (one projection).

    Names that clean to nothing are dropped with their data.
    """
    names = unique_names([column_identifier(c) for c in df.columns])
    return df.select(*[_q(c).alias(n) for c, n in zip(df.columns, names) if n is not None])


def stamp_lineage(df: DataFrame, etl_id: int | Column | None, file_id: int | Column | None,
                  flag: bool = True) -> DataFrame:
    """Add the load id, the file id and (unless ``flag`` is False) an active delete flag.

    Business columns named like a lineage column are rejected instead of overwritten.
    """
    clash = [c for c in df.columns if c.lower() in ("etl_id", "file_id", "is_deleted", "row_hash")]
    if clash:
        raise ValueError(f"business columns clash with lineage columns: {clash}")

    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    out = df.withColumns({"etl_id": lit(etl_id).cast("bigint"), "file_id": lit(file_id).cast("bigint")})
    return out.withColumn("is_deleted", F.lit(False)) if flag else out


def with_row_hash(df: DataFrame, columns: list[str] | None = None, encoding: str = "delimited") -> DataFrame:
    """Add or replace ``row_hash``.

    ``encoding="delimited"`` is the raw-table rule (values joined by '||', NULL as
    'NULL'); ``"json"`` hashes ``to_json`` of a struct of the business columns in name
    order, which tells NULL from 'NULL' and values that contain the separator apart.
    ``columns`` pins the hashed columns, so dropping an all-empty column later does not
    change every hash.
    """
    cols = hash_columns(columns if columns is not None else df.columns)
    if encoding == "delimited":
        expr = row_hash_expr(cols)
    elif encoding == "json":
        expr = F.sha2(F.to_json(F.struct(*[_q(c).alias(c) for c in cols])), 256)
    else:
        raise ValueError("encoding must be 'delimited' or 'json'")
    return df.withColumn("row_hash", expr)
