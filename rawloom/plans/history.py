"""Jobs over a raw history table, its incoming batches and its external copy.

Each function takes a session and the folder holding the tables (``<name>.parquet``) and
returns a lazy DataFrame. Table names are keyword arguments so the same jobs run on any
raw table of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawloom.functions.flags import deleted_expr, flag_column
from rawloom.functions.text import unify_missing, render_text
from rawloom.operators import loads, revisions
from rawloom.session import checkpoint_dir
from rawloom.sources.tables import CatalogTables, fresh_tables, load_table

RAW = "bronze_perf"
INCOMING = "incoming_perf"
EXTERNAL = "external_perf"

# Types of the external copy's business columns.
TYPES = {"region": "string", "site_code": "string", "period": "date", "product_line": "string", "units": "bigint",
         "net_revenue": "decimal(18,2)", "fee_rate": "double", "comment": "string"}


def _incoming_batch(spark: SparkSession, base_dir: str, incoming: str) -> DataFrame:
    """All waiting batches of one run, united by name."""
    return load_table(spark, base_dir, incoming)


def active_rows(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Current state of a raw history table: rows whose flag reads 'false'."""
    return loads.active_rows(load_table(spark, base_dir, table))


def row_hash(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Every row with its content hash recomputed from the business values."""
    return loads.with_row_hash(load_table(spark, base_dir, table))


def retrofit_row_hash(spark: SparkSession, base_dir: str, table: str = RAW,
                      tables: CatalogTables | None = None) -> DataFrame:
    """Save the table with missing content hashes filled, stored ones kept, and return it.

    The result is the catalog table of the same name in ``tables`` (a new database by default).
    """
    rows = loads.retrofit_row_hash(load_table(spark, base_dir, table))
    return (tables or fresh_tables(spark, "retrofit")).overwrite(table, rows)


def repair_reload_duplicates(spark: SparkSession, base_dir: str, table: str = RAW,
                             tables: CatalogTables | None = None) -> DataFrame:
    """Save the table with each content active only in its latest load, and return it."""
    rows = revisions.keep_latest_active(load_table(spark, base_dir, table))
    return (tables or fresh_tables(spark, "repair")).overwrite(table, rows)


def typed_active_rows(spark: SparkSession, base_dir: str, table: str = RAW,
                      tables: CatalogTables | None = None) -> DataFrame:
    """Active rows in the types of the external copy.

    Rows with a value that doesn't convert are saved as ``<table>_quarantine`` in ``tables``, with
    the names of the columns that failed.
    """
    active = loads.active_rows(load_table(spark, base_dir, table))
    lower = active.toDF(*[c.lower() for c in active.columns])
    typed = revisions.typed_rows(lower, TYPES)
    bad = typed.filter(F.size("failed_columns") > 0).select(*lower.columns, "failed_columns")
    (tables or fresh_tables(spark, "typed")).overwrite(f"{table}_quarantine", bad)
    return typed.filter(F.size("failed_columns") == 0).select(
        *[F.col(f"typed_{c}").alias(c) for c in TYPES], "file_id")


def restated_site_revenue(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Net revenue per site and month that a load changed or dropped against the load before."""
    rows = load_table(spark, base_dir, table).filter(F.col("etl_id").isNotNull() & (F.col("etl_id") != -1))
    site, period, revenue = (revisions.PARSERS[TYPES[c]](unify_missing(F.col(c))) for c in ("site_code", "period", "net_revenue"))
    figures = (rows.select("etl_id", site.alias("site_code"), F.trunc(period, "month").alias("month"), revenue.alias("net_revenue"))
               .dropna().groupBy("etl_id", "site_code", "month").agg(F.sum("net_revenue").alias("net_revenue")))
    return revisions.restated_figures(figures, _numbered_loads(rows), ["site_code", "month"], "net_revenue")


def append_by_name(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """The raw table with the waiting batch appended, columns bound by name."""
    return loads.append_by_name(load_table(spark, base_dir, table), _incoming_batch(spark, base_dir, incoming))


def truncate_reload(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """The raw table replaced by the run's batches, schema kept."""
    return loads.truncate_reload(load_table(spark, base_dir, table), _incoming_batch(spark, base_dir, incoming))


def soft_delete_reload(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """All active rows flagged deleted, the batch appended as active."""
    return loads.soft_delete_reload(load_table(spark, base_dir, table), _incoming_batch(spark, base_dir, incoming))


def expire_missing_hashes(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """Rows whose stored hash left the batch (or that were inactive) flagged deleted."""
    return loads.expire_missing(load_table(spark, base_dir, table), _incoming_batch(spark, base_dir, incoming))


def hash_merge_changed(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """Keyless change capture appending only new or changed rows."""
    return loads.hash_merge(load_table(spark, base_dir, table), _incoming_batch(spark, base_dir, incoming), "changed")


def hash_merge_append_all(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """Change capture that expires vanished hashes and appends the whole batch again."""
    return loads.hash_merge(load_table(spark, base_dir, table), _incoming_batch(spark, base_dir, incoming), "all")


def backfill_from_external(spark: SparkSession, base_dir: str, table: str = RAW, external: str = EXTERNAL) -> DataFrame:
    """The raw table with every external row appended as an active text row, load id -1."""
    return loads.backfill(load_table(spark, base_dir, table), load_table(spark, base_dir, external))


def cells_as_text(spark: SparkSession, base_dir: str, table: str = EXTERNAL, null_text: str | None = None) -> DataFrame:
    """Every column rendered as raw-table text, missing-value tokens unified to ``null_text``."""
    df = load_table(spark, base_dir, table)
    return df.select(*[unify_missing(render_text(F.col(f"`{c}`"), df.schema[c].dataType), null_text).alias(c)
                       for c in df.columns])


def replay_batches(target: DataFrame, batches: DataFrame, spark: SparkSession) -> DataFrame:
    """Apply each load id's rows of ``batches`` in ascending order with hash change capture.

    Load ids are metadata (a handful per run), so the loop runs on the driver; each step's
    state is checkpointed to the shared checkpoint folder to keep the plan short.
    """
    checkpoint_dir(spark)
    etl_ids = [r[0] for r in batches.select("etl_id").distinct().orderBy("etl_id").collect()]
    state = target
    for i, e in enumerate(etl_ids):
        step = batches.filter(F.col("etl_id").isNull() if e is None else F.col("etl_id") == F.lit(e))
        state = loads.hash_merge(state, step, "changed").checkpoint(eager=True)
    if not etl_ids:
        state = loads.with_bool_flag(loads.retrofit_row_hash(target))
    return state


def replay_incoming_batches(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """The raw table after applying every waiting batch in load order."""
    return replay_batches(load_table(spark, base_dir, table), load_table(spark, base_dir, incoming), spark)


# --------------------------------------------------------------------------- reports


def load_snapshot_counts(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Per load id and flag state, the number of rows."""
    df = load_table(spark, base_dir, table)
    f = flag_column(df)
    flag = deleted_expr(F.col(f)) if f else F.lit(False)
    return (df.groupBy(F.col("etl_id"), flag.alias("is_deleted"))
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_active_rows(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Contents active more than once, with their copies and load ids."""
    df = loads.active_rows(load_table(spark, base_dir, table))
    h = loads.hash_of_business_values(df)
    g = (df.select(h.alias("row_hash"), "Site_Code", "etl_id")
         .groupBy("row_hash")
         .agg(F.count(F.lit(1)).alias("copies"), F.min("Site_Code").alias("Site_Code"),
              F.array_sort(F.collect_set("etl_id")).alias("etl_ids")))
    return g.filter(F.col("copies") >= 2).select("row_hash", "Site_Code", "copies", "etl_ids")


def hash_integrity_check(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Per load id: rows, rows without a stored hash, rows whose stored hash is wrong."""
    df = load_table(spark, base_dir, table)
    h = loads.hash_of_business_values(df)
    return (df.groupBy("etl_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("row_hash").isNull()).alias("null_hashes"),
                 F.count_if(F.col("row_hash").isNotNull() & (F.col("row_hash") != h)).alias("mismatched")))


def approx_distinct_hashes_per_load(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Per load id: exact rows and a HyperLogLog++ estimate (1% error) of distinct stored hashes."""
    df = load_table(spark, base_dir, table)
    return (df.groupBy("etl_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("row_hash", 0.01).cast("double").alias("distinct_hashes")))


def _numbered_loads(rows: DataFrame) -> DataFrame:
    """Every load id with its number ``no`` in load order and the id after it."""
    order = Window.orderBy("etl_id")  # over load ids only
    return rows.select("etl_id").distinct().select(
        "etl_id", F.row_number().over(order).alias("no"), F.lead("etl_id").over(order).alias("next_etl_id"))


def _contents_per_load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Rows ``n`` per load and content ``h``, with the load's number ``no`` and the load after it."""
    df = load_table(spark, base_dir, table).filter(F.col("etl_id").isNotNull() & (F.col("etl_id") != -1))
    return (df.select("etl_id", loads.hash_of_business_values(df).alias("h"))
            .groupBy("etl_id", "h").agg(F.count(F.lit(1)).alias("n")).join(_numbered_loads(df), "etl_id"))


def load_change_summary(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """Between each load and the previous one: rows added, removed and unchanged by content."""
    by_content = Window.partitionBy("h").orderBy("no")  # at most one row per load
    held = _contents_per_load(spark, base_dir, table).withColumn(
        "same", F.when(F.lag("no").over(by_content) == F.col("no") - 1, F.least("n", F.lag("n").over(by_content))))
    totals = held.groupBy("etl_id").agg(F.sum("n").alias("total"), F.coalesce(F.sum("same"), F.lit(0)).alias("unchanged"))
    order = Window.orderBy("etl_id")
    return (totals.withColumns({"previous_etl_id": F.lag("etl_id").over(order), "previous": F.lag("total").over(order)})
            .filter(F.col("previous_etl_id").isNotNull())
            .select("etl_id", "previous_etl_id", (F.col("total") - F.col("unchanged")).alias("added"),
                    (F.col("previous") - F.col("unchanged")).alias("removed"), "unchanged"))


def content_validity_periods(spark: SparkSession, base_dir: str, table: str = RAW) -> DataFrame:
    """For each row content, the unbroken runs of loads that held it and the load that ended each run."""
    by_content = Window.partitionBy("h").orderBy("no")
    runs = _contents_per_load(spark, base_dir, table).withColumn("run", F.col("no") - F.row_number().over(by_content))
    return (runs.groupBy("h", "run").agg(F.min("etl_id").alias("first_etl_id"), F.max("etl_id").alias("last_etl_id"),
                                         F.max_by("next_etl_id", "no").alias("ended_by_etl_id"))
            .select(F.col("h").alias("row_hash"), "first_etl_id", "last_etl_id", "ended_by_etl_id"))


def publish_backfill_diff(spark: SparkSession, base_dir: str, table: str = RAW, external: str = EXTERNAL) -> DataFrame:
    """Per content hash whose row count differs, the counts on the raw and external sides."""
    raw = loads.active_rows(load_table(spark, base_dir, table))
    ext = load_table(spark, base_dir, external)
    ext_text = ext.select(*[unify_missing(render_text(F.col(f"`{c}`"), ext.schema[c].dataType), "nan").alias(c)
                            for c in ext.columns])
    target_business = [c for c in raw.columns if c.lower() not in loads.LINEAGE_COLUMNS]
    ext_rows = loads.conform(ext_text.drop(*[c for c in ext_text.columns if c.lower() in loads.LINEAGE_COLUMNS]),
                             raw.select(*target_business).schema)
    r = raw.select(loads.hash_of_business_values(raw).alias("row_hash")).groupBy("row_hash").agg(
        F.count(F.lit(1)).alias("bronze_rows"))
    e = ext_rows.select(loads.hash_of_business_values(ext_rows).alias("row_hash")).groupBy("row_hash").agg(
        F.count(F.lit(1)).alias("external_rows"))
    j = r.join(e, "row_hash", "full_outer")
    out = j.select("row_hash", F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
                   F.coalesce("external_rows", F.lit(0)).alias("external_rows"))
    return out.filter(F.col("bronze_rows") != F.col("external_rows"))


def schema_compatibility_check(spark: SparkSession, base_dir: str, table: str = RAW, incoming: str = INCOMING) -> DataFrame:
    """Column problems an append of the batch would meet: missing, unknown, type mismatch."""
    target = load_table(spark, base_dir, table)
    batch = load_table(spark, base_dir, incoming)
    rows = compare_schemas(target.schema, batch.schema)
    return spark.createDataFrame(rows, "column_name string, problem string")


def compare_schemas(target, batch) -> list[tuple[str, str]]:
    """Schema-only comparison of a batch with its target (names matched ignoring case)."""
    t = {f.name.lower(): f for f in target.fields}
    b = {f.name.lower(): f for f in batch.fields}
    rows = []
    for f in target.fields:
        if f.name.lower() not in b:
            rows.append((f.name, "missing_in_batch"))
        elif b[f.name.lower()].dataType != f.dataType:
            rows.append((f.name, "type_mismatch"))
    for f in batch.fields:
        if f.name.lower() not in t:
            rows.append((f.name, "unknown_in_target"))
    return rows


def state_after_load(rows: DataFrame, periods: DataFrame, etl_id: int) -> DataFrame:
    """Rows of a history table that were active right after load ``etl_id``, whatever later loads did to them.

    Rows that are active today were so since their own load. A deleted row was expired by the first later
    load without its content (``periods``, from :func:`content_validity_periods`), or by the very next load
    if it has no stored hash, as such loads replaced all rows. Rows with an unknown flag or load are left out.
    """
    deleted = deleted_expr(F.col(flag_column(rows)))
    past = rows.filter((F.col("etl_id") <= F.lit(etl_id)) & (F.col("etl_id") != -1))
    since = past.filter(~deleted | (F.col("etl_id") == F.lit(etl_id)) & deleted)
    held = (periods.filter(F.col("ended_by_etl_id").isNotNull() & F.lit(etl_id).between(F.col("first_etl_id"), F.col("last_etl_id")))
            .select(F.col("row_hash").alias("_held"), F.col("first_etl_id").alias("_since")))
    older = (past.filter(deleted & (F.col("etl_id") < F.lit(etl_id)) & F.col("row_hash").isNotNull())
             .withColumn("_content", loads.hash_of_business_values(rows)))
    expired_later = older.join(held, (F.col("_content") == F.col("_held")) & (F.col("etl_id") >= F.col("_since")), "left_semi")
    return loads.with_bool_flag(since.unionByName(expired_later.drop("_content"))).withColumn("is_deleted", F.lit(False))


def rebuild_state_after_load(spark: SparkSession, base_dir: str, table: str = RAW, etl_id: int | None = None) -> DataFrame:
    """Active rows as they stood right after load ``etl_id`` (default: the second-newest load)."""
    df = load_table(spark, base_dir, table)
    if etl_id is None:
        ids = (df.select("etl_id").where(F.col("etl_id").isNotNull() & (F.col("etl_id") != -1)).distinct()
               .orderBy(F.col("etl_id").desc()).limit(2).collect())
        etl_id = ids[-1][0] if ids else None
    return state_after_load(df, content_validity_periods(spark, base_dir, table), etl_id)
