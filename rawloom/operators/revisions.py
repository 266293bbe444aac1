"""Correcting and reading raw history tables: typed rows, repeated reloads, restated figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawloom.functions.flags import active_expr
from rawloom.functions.parse import parse_date, parse_decimal, parse_double, parse_long
from rawloom.functions.text import unify_missing
from rawloom.operators import loads

PARSERS = {
    "date": parse_date,
    "bigint": parse_long,
    "double": parse_double,
    "decimal(18,2)": lambda text: parse_decimal(text, 18, 2),
    "string": lambda text: text,
}


def typed_rows(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns read as ``types`` (column -> type), with the columns that failed in ``failed_columns``.

    Missing-value tokens become NULL. Columns not named in ``types`` are left out.
    """
    text = {c: unify_missing(F.col(f"`{c}`")) for c in types}
    typed = {c: PARSERS[kind](text[c]) for c, kind in types.items()}
    failed = F.array_compact(F.array(*[F.when(text[c].isNotNull() & typed[c].isNull(), F.lit(c))
                                       for c, kind in types.items() if kind != "string"]))
    return rows.withColumns({**{f"typed_{c}": typed[c] for c in types}, "failed_columns": failed})


def keep_latest_active(history: DataFrame) -> DataFrame:
    """Leave each content active only in its latest load; the flag becomes a boolean ``is_deleted``.

    Content is compared by hashes computed afresh. The latest load of each content that several
    loads hold active comes from an aggregation, so that a content with very many copies is
    never gathered in one task.
    """
    flag = loads.flag_column(history)
    rows = history.withColumn("_content", F.when(active_expr(F.col(flag)), loads.hash_of_business_values(history)))
    load = F.struct(F.col("etl_id").isNotNull().alias("known"), "etl_id")  # a NULL id is older than any other
    repeated = (rows.filter(F.col("_content").isNotNull()).groupBy("_content")
                .agg(F.min(load).alias("_first"), F.max(load).alias("_last")).filter("_first <> _last")
                .select("_content", F.col("_last.etl_id").alias("_latest")))
    older = F.col("_latest").isNotNull() & ~F.col("etl_id").eqNullSafe(F.col("_latest"))
    joined = rows.filter(F.col("_content").isNotNull()).join(repeated, "_content", "left")
    judged = joined.select(*[older.alias(loads.FLAG) if c == flag else F.col(f"`{c}`") for c in history.columns])
    others = rows.filter(F.col("_content").isNull()).select(*history.columns)
    return judged.unionByName(loads.with_bool_flag(others))


def restated_figures(figures: DataFrame, loads_in_order: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Figures that the next load changed or dropped.

    ``figures``: ``etl_id``, ``keys`` and ``value``, once per load and key. ``loads_in_order``:
    every load's ``etl_id``, its number ``no`` and ``next_etl_id``.
    """
    by_key = Window.partitionBy(*keys).orderBy("no")  # at most one row per load
    now: Column = F.when(F.lead("no").over(by_key) == F.col("no") + 1, F.lead(value).over(by_key))
    return (figures.join(loads_in_order, "etl_id").withColumn("_now", now)
            .filter(F.col("next_etl_id").isNotNull() & ~F.col("_now").eqNullSafe(F.col(value)))
            .select(F.col("next_etl_id").alias("etl_id"), F.col("etl_id").alias("previous_etl_id"), *keys,
                    F.col("_now").alias(value), F.col(value).alias(f"previous_{value}")))


def load_lineage(rows: DataFrame, ledger: DataFrame, audit: DataFrame) -> DataFrame:
    """Per table and load: rows loaded, active and expired, ledger files and their states, audited sheets.

    ``rows`` has ``table_name``, ``etl_id``, ``file_id`` and the delete flag. Data rows are counted
    per file first; only those counts meet the ledger and the audit.
    """
    load = ["table_name", "etl_id"]
    flag = F.lower(F.col(loads.flag_column(rows)).cast("string"))
    counts = rows.groupBy(*load, "file_id").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.count_if(flag == "false").alias("active_rows"),
        F.count_if(flag == "true").alias("expired_rows"))
    files = (counts.select(*load, "file_id").join(ledger, "file_id")
             .select(*load, "file_name", "file_status", F.year("created_date").alias("load_year"),
                     F.month("created_date").alias("load_month")).distinct())
    sheets = (audit.distinct().withColumnRenamed("destination_table", "table_name")
              .join(files.drop("file_status").distinct(), ["table_name", "file_name", "load_year", "load_month"])
              .groupBy(*load).agg(F.count(F.lit(1)).alias("audit_sheets")))
    parts = (counts.drop("file_id").unionByName(files.drop("load_year", "load_month"), allowMissingColumns=True)
             .unionByName(sheets, allowMissingColumns=True))
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_loaded", "active_rows", "expired_rows")]
    return parts.groupBy(*load).agg(
        *total, F.array_sort(F.collect_set("file_name")).alias("files"),
        F.array_sort(F.collect_set("file_status")).alias("file_statuses"),
        F.coalesce(F.sum("audit_sheets"), F.lit(0)).alias("audit_sheets"))
