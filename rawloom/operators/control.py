"""Operators over the control tables that drive workbook loads.

The control tables are pipelines, their name-value parameters, the scheduler's run
history, the file ledger and the load audit. Every operator works on all pipelines and
files at once with joins and aggregations, instead of point lookups per pipeline.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawloom.functions.names import table_identifier_col
from rawloom.session import checkpoint_dir

# The five settings every configured load needs.
SETTINGS = ["workbook_path", "db_catalog", "sheet_mapping", "archive_folder", "failure_folder"]
DEFAULT_SKIP_MARKER = "_legacy"

MAPPING_ENTRY = T.StructType([
    T.StructField("destination_table", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("header_rows_to_skip", T.StringType()),
    T.StructField("footer_rows_to_skip", T.IntegerType()),
    T.StructField("workbook_path", T.StringType()),
])
PARSED_MAPPING = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("entries", T.ArrayType(MAPPING_ENTRY)),
])


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """The path without its base name (everything up to and including the last '/')."""
    return F.regexp_replace(path, "[^/]*$", "")


# --------------------------------------------------------------------------- configuration


def _setting_values(parameters: DataFrame) -> DataFrame:
    """Per (pipeline_id, setting): number of distinct non-NULL values and the value if single."""
    p = parameters.filter(F.col("variable_name").isin(*SETTINGS))
    return (p.groupBy("pipeline_id", "variable_name")
            .agg(F.count_distinct("variable_value").alias("nd"),
                 F.min("variable_value").alias("v"),
                 F.count_if(F.col("variable_value").isNotNull() & (F.col("variable_value") != "")).alias("filled")))


def pipeline_config(pipelines: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per pipeline row with its five settings and the names of conflicting ones.

    A setting is its value when the pipeline's rows hold exactly one distinct non-NULL
    value, else NULL; ``conflicts`` lists settings with two or more, sorted.
    """
    sv = _setting_values(parameters)
    pivoted = sv.groupBy("pipeline_id").agg(
        *[F.max(F.when((F.col("variable_name") == n) & (F.col("nd") == 1), F.col("v"))).alias(n) for n in SETTINGS],
        F.array_sort(F.collect_list(F.when(F.col("nd") >= 2, F.col("variable_name")))).alias("conflicts"))
    out = pipelines.select("pipeline_id", "pipeline_name").join(pivoted, "pipeline_id", "left")
    return out.select("pipeline_id", "pipeline_name", *SETTINGS,
                      F.coalesce("conflicts", F.array().cast("array<string>")).alias("conflicts"))


def runnable_pipelines(config: DataFrame, skip_marker: str = DEFAULT_SKIP_MARKER) -> DataFrame:
    """Pipelines whose catalog does not contain the legacy marker (case-sensitive); NULL is kept."""
    return config.filter(~F.coalesce(F.col("db_catalog").contains(skip_marker), F.lit(False)))


def attach_etl_id(history: DataFrame) -> DataFrame:
    """Per run id: its load id when exactly one is recorded, the number recorded, and a status."""
    g = history.groupBy("job_run_id").agg(F.count_distinct("etl_id").alias("etl_ids"), F.min("etl_id").alias("e"))
    return g.select("job_run_id", F.when(F.col("etl_ids") == 1, F.col("e")).cast("bigint").alias("etl_id"),
                    F.col("etl_ids").cast("bigint").alias("etl_ids"),
                    F.when(F.col("etl_ids") == 1, F.lit("ok")).when(F.col("etl_ids") > 1, F.lit("conflict"))
                    .alias("status"))


def runs_with_etl_id(runs: DataFrame, history: DataFrame) -> DataFrame:
    """A caller's (pipeline_name, job_run_id) runs with their load id; unknown run ids get NULL."""
    return runs.join(attach_etl_id(history), "job_run_id", "left")


# --------------------------------------------------------------------------- sheet mappings


def _skip_text(v) -> str | None:
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return str(v)
    if isinstance(v, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in v):
        return "[" + ",".join(str(x) for x in v) + "]"
    if isinstance(v, str) and v.strip().isdigit():
        return v.strip()
    return None


def parse_mapping_text(text: str | None) -> dict | None:
    """Parse one sheet mapping: ``{"valid": bool, "entries": [...]}``, or None for NULL.

    Valid means a non-empty JSON array of objects, each with a non-empty string
    ``destination_table``. Counts of rows to skip become digits ('2'), lists become
    '[0,1]'; unknown keys are ignored.
    """
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return {"valid": False, "entries": None}
    if not isinstance(value, list) or not value:
        return {"valid": False, "entries": None}
    entries = []
    for e in value:
        if not isinstance(e, dict):
            return {"valid": False, "entries": None}
        dest = e.get("destination_table")
        if not isinstance(dest, str) or dest == "":
            return {"valid": False, "entries": None}
        footer = e.get("footer_rows_to_skip")
        sheet = e.get("sheet_name")
        wb = e.get("workbook_path")
        entries.append({
            "destination_table": dest,
            "sheet_name": sheet if isinstance(sheet, str) else None,
            "header_rows_to_skip": _skip_text(e.get("header_rows_to_skip")),
            "footer_rows_to_skip": footer if isinstance(footer, int) and not isinstance(footer, bool) else None,
            "workbook_path": wb if isinstance(wb, str) else None,
        })
    return {"valid": True, "entries": entries}


@F.pandas_udf(PARSED_MAPPING)
def parse_mapping_udf(s: pd.Series) -> pd.DataFrame:
    """Vectorised JSON validation of sheet-mapping values (one small text per pipeline)."""
    parsed = [parse_mapping_text(v) if isinstance(v, str) else None for v in s]
    return pd.DataFrame({
        "valid": [None if p is None else p["valid"] for p in parsed],
        "entries": [None if p is None else p["entries"] for p in parsed],
    })


def expand_sheet_mapping(config: DataFrame) -> DataFrame:
    """One row per mapping entry in array order, or one status row for a missing or invalid mapping."""
    parsed = config.select("pipeline_id", "sheet_mapping", parse_mapping_udf(F.col("sheet_mapping")).alias("p"))
    status = (F.when(F.col("sheet_mapping").isNull(), F.lit("missing_mapping"))
              .when(~F.col("p.valid"), F.lit("invalid_mapping")).otherwise(F.lit("ok")))
    staged = parsed.select("pipeline_id", status.alias("status"),
                           F.when(F.col("p.valid"), F.col("p.entries")).alias("entries"))
    exploded = staged.select("pipeline_id", "status", F.posexplode_outer("entries").alias("entry_index", "e"))
    return exploded.select(
        "pipeline_id",
        F.when(F.col("status") == "ok", F.col("entry_index")).cast("int").alias("entry_index"),
        F.col("e.destination_table").alias("destination_table"),
        F.col("e.sheet_name").alias("sheet_name"),
        F.col("e.header_rows_to_skip").alias("header_rows_to_skip"),
        F.col("e.footer_rows_to_skip").alias("footer_rows_to_skip"),
        F.col("e.workbook_path").alias("workbook_path"),
        "status")


def route_entries(entries: DataFrame, config: DataFrame) -> DataFrame:
    """Each valid entry's source workbook and fully qualified destination table.

    The source is the entry's own workbook when given and non-empty, else the master.
    The table is ``db_catalog`` plus the last dotted part of ``destination_table``, folded
    to ASCII with other characters replaced by '_' and a leading digit guarded.
    """
    ok = entries.filter(F.col("status") == "ok")
    j = ok.join(config.select("pipeline_id", F.col("workbook_path").alias("master"), "db_catalog"), "pipeline_id", "left")
    source = F.coalesce(F.nullif(F.col("workbook_path"), F.lit("")), F.col("master"))
    table = table_identifier_col(F.substring_index(F.col("destination_table"), ".", -1))
    return j.select("pipeline_id", "entry_index", source.alias("source_path"),
                    F.concat(F.col("db_catalog"), F.lit("."), table).alias("table_name"))


def source_files(config: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct (pipeline_id, path) inputs: the master and every non-empty override."""
    masters = config.select("pipeline_id", F.col("workbook_path").alias("path")).filter(F.col("path").isNotNull())
    overrides = (entries.filter((F.col("status") == "ok") & F.col("workbook_path").isNotNull() & (F.col("workbook_path") != ""))
                 .select("pipeline_id", F.col("workbook_path").alias("path")))
    return masters.unionByName(overrides).distinct()


def archive_destinations(files: DataFrame, config: DataFrame) -> DataFrame:
    """Where each input goes after its run: archive folder on success, failure folder on failure."""
    j = files.join(config.select("pipeline_id", "archive_folder", "failure_folder"), "pipeline_id", "left")
    b = base_name(F.col("path"))

    def dest(folder: str) -> Column:
        return F.concat(F.regexp_replace(F.col(folder), "/+$", ""), F.lit("/"), b)

    return j.select("pipeline_id", "path", dest("archive_folder").alias("archive_path"),
                    dest("failure_folder").alias("failure_path"))


def validate_config(pipelines: DataFrame, parameters: DataFrame, skip_marker: str = DEFAULT_SKIP_MARKER) -> DataFrame:
    """One row per (pipeline_id, problem) found before any load; clean pipelines give none."""
    sv = _setting_values(parameters)
    per = sv.groupBy("pipeline_id").agg(
        *[F.max(F.when(F.col("variable_name") == n, F.col("filled"))).alias(f"f_{n}") for n in SETTINGS],
        *[F.max(F.when(F.col("variable_name") == n, F.col("nd"))).alias(f"d_{n}") for n in SETTINGS])
    config = pipeline_config(pipelines, parameters)
    dup_names = (pipelines.groupBy("pipeline_name").agg(F.count_distinct("pipeline_id").alias("ids"))
                 .filter(F.col("ids") >= 2).select("pipeline_name", F.lit(True).alias("dup")))
    j = (config.join(per, "pipeline_id", "left").join(dup_names, "pipeline_name", "left")
         .withColumn("p", parse_mapping_udf(F.col("sheet_mapping"))))
    problems = []
    for n in SETTINGS:
        problems.append(F.when(F.coalesce(F.col(f"f_{n}"), F.lit(0)) == 0, F.lit(f"missing_{n}")))
        problems.append(F.when(F.coalesce(F.col(f"d_{n}"), F.lit(0)) >= 2, F.lit(f"conflicting_{n}")))
    problems.append(F.when(F.col("dup"), F.lit("duplicate_name")))
    problems.append(F.when(F.col("sheet_mapping").isNotNull() & ~F.col("p.valid"), F.lit("invalid_mapping")))
    problems.append(F.when(F.coalesce(F.col("db_catalog").contains(skip_marker), F.lit(False)), F.lit("skipped")))
    out = j.select("pipeline_id", "pipeline_name", F.explode(F.array(*problems)).alias("problem"))
    return out.filter(F.col("problem").isNotNull())


# --------------------------------------------------------------------------- file ledger


LEDGER_COLUMNS = ["file_id", "etl_id", "file_name", "file_path", "file_date", "file_import", "file_status",
                  "created_date"]


def number_in_order(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Number the rows from 1 in the order of a column, each range of values in a task of its own."""
    checkpoint_dir(rows.sparkSession)
    ranges = rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + place).drop("_range", "_start")


def register_files(ledger: DataFrame, arrival_paths: DataFrame, as_of: Column, run_etl_id: int | None) -> DataFrame:
    """The whole ledger after registering a run's input files.

    Earlier rows with an arriving base name become 'Deleted'; every distinct arriving path
    gets a new row with id ``max(file_id) + position`` in path order, 'Active' unless a
    later arriving path has the same base name. Arrivals may carry their own ``etl_id``;
    ``run_etl_id`` stands in where they don't.
    """
    own = F.col("etl_id") if "etl_id" in arrival_paths.columns else F.lit(None)
    arrivals = (arrival_paths.filter(F.col("path").isNotNull()).groupBy(F.col("path").alias("file_path"))
                .agg(F.coalesce(F.max(own), F.lit(run_etl_id)).cast("bigint").alias("etl_id"))
                .withColumn("file_name", base_name(F.col("file_path"))))
    names = arrivals.select("file_name").distinct().withColumn("_arriving", F.lit(True))
    top = ledger.agg(F.max("file_id")).collect()[0][0] or 0
    old = (ledger.join(names, "file_name", "left")
           .withColumn("file_status", F.when(F.col("_arriving"), F.lit("Deleted")).otherwise(F.col("file_status")))
           .select(*LEDGER_COLUMNS))
    last_of_name = Window.partitionBy("file_name")
    ts_type = ledger.schema["created_date"].dataType
    new = (number_in_order(arrivals, "file_path", "_pos")
           .withColumn("_last", F.max("file_path").over(last_of_name))
           .select((F.lit(top) + F.col("_pos")).cast("bigint").alias("file_id"),
                   "etl_id", "file_name", "file_path",
                   F.to_date(as_of).alias("file_date"),
                   F.lit(True).alias("file_import"),
                   F.when(F.col("file_path") == F.col("_last"), F.lit("Active")).otherwise(F.lit("Deleted"))
                   .alias("file_status"),
                   as_of.cast(ts_type).alias("created_date")))
    return old.unionByName(new)


def current_file_ids(ledger: DataFrame) -> DataFrame:
    """Per file name: the newest registration's id, status and time, and the number of registrations."""
    return ledger.groupBy("file_name").agg(
        F.max("file_id").alias("file_id"),
        F.max_by("file_status", "file_id").alias("file_status"),
        F.max_by("created_date", "file_id").alias("created_date"),
        F.count(F.lit(1)).alias("registrations"))


def set_file_status(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger with listed file ids set to their outcome; unknown ids are ignored.

    Raises ``ValueError`` when one file id is given two different outcomes.
    """
    o = outcomes.groupBy("file_id").agg(F.count_distinct("outcome").alias("n"), F.min("outcome").alias("outcome"))
    clash = o.filter(F.col("n") > 1).select("file_id").limit(5).collect()
    if clash:
        raise ValueError(f"file ids with conflicting outcomes: {[r[0] for r in clash]}")
    j = ledger.join(o.select("file_id", "outcome"), "file_id", "left")
    return j.select(*[(F.coalesce(F.col("outcome"), F.col("file_status")).alias(c) if c == "file_status" else F.col(c))
                      for c in LEDGER_COLUMNS])


def failed_files_to_retry(ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Last registrations that failed and whose file is still in the landing area."""
    last = ledger.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    rows = ledger.join(last, ["file_name", "file_id"]).filter(F.col("file_status") == "Failed")
    present = landing.select(F.col("path").alias("file_path")).distinct()
    return rows.join(present, "file_path", "left_semi").select("file_id", "file_name", "file_path", "created_date")


def stale_active_files(ledger: DataFrame, as_of: Column, max_age_hours: int = 24) -> DataFrame:
    """Rows left 'Active': superseded by a newer registration, or the newest but older than ``max_age``."""
    newest = ledger.groupBy("file_name").agg(F.max("file_id").alias("_newest"))
    j = ledger.filter(F.col("file_status") == "Active").join(newest, "file_name")
    cutoff = as_of.cast(ledger.schema["created_date"].dataType) - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    reason = (F.when(F.col("file_id") < F.col("_newest"), F.lit("superseded"))
              .when(F.col("created_date") < cutoff, F.lit("stalled")))
    return j.select("file_id", "file_name", "created_date", reason.alias("reason")).filter(F.col("reason").isNotNull())


def file_reload_history(ledger: DataFrame) -> DataFrame:
    """Per file name: registrations, first and last time, last status, failures, folders."""
    return ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        F.max_by("file_status", "file_id").alias("last_status"),
        F.count_if(F.col("file_status") == "Failed").alias("failed"),
        F.count_distinct(folder_of(F.col("file_path"))).alias("folders"))


# --------------------------------------------------------------------------- audit


def audit_ledger_reconcile(audit: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file name: distinct audit rows, successful ledger rows, and which side is missing."""
    a = audit.distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("audit_rows"))
    s = ledger.filter(F.col("file_status") == "Success").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("success_rows"))
    j = a.join(s, "file_name", "full_outer").select(
        "file_name", F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"),
        F.coalesce("success_rows", F.lit(0)).alias("success_rows"))
    status = (F.when((F.col("audit_rows") > 0) & (F.col("success_rows") > 0), F.lit("ok"))
              .when(F.col("audit_rows") > 0, F.lit("audit_without_success"))
              .otherwise(F.lit("success_without_audit")))
    return j.withColumn("status", status)


def monthly_load_volume(audit: DataFrame) -> DataFrame:
    """Per destination and month: distinct sheets loaded, files and pipelines."""
    return audit.distinct().groupBy("destination_table", "load_year", "load_month").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("pipeline_name").alias("loads"))


def audit_rows(report: DataFrame, as_of: Column) -> DataFrame:
    """Audit rows of a run: one per loaded sheet, with UTC year and month of ``as_of``."""
    loaded = report.filter(F.col("status") == "loaded")
    utc = F.to_utc_timestamp(as_of, F.current_timezone())  # wall time in UTC, whatever the session zone
    return loaded.select("pipeline_name", base_name(F.col("source_path")).alias("file_name"), "sheet_name",
                         "destination_table", F.year(utc).cast("int").alias("load_year"),
                         F.month(utc).cast("int").alias("load_month"))


def destination_collisions(routes: DataFrame) -> DataFrame:
    """Destination tables (compared ignoring case) fed by two or more mapping entries."""
    r = routes.filter(F.col("table_name").isNotNull()).withColumn("table_name", F.lower("table_name"))
    g = r.groupBy("table_name").agg(F.count(F.lit(1)).alias("entries"),
                                    F.array_sort(F.collect_set("pipeline_id")).alias("pipeline_ids"))
    return g.filter(F.col("entries") >= 2)
