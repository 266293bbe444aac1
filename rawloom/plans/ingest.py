"""The workbook ingest job: configuration to raw tables, ledger, audit and file moves.

One run covers any number of pipelines at once. The flow:

1. **Plan** (no writes): resolve each named pipeline's configuration and load id, skip
   legacy-catalog pipelines, fail invalid ones, choose and clean every entry's sheet,
   and fail a whole pipeline when any of its entries fails. ``plan_run`` returns the
   report; a dry run stops here.
2. **Register** every input workbook of the pipelines that passed configuration in the
   file ledger (earlier rows of the same name become 'Deleted').
3. **Stage** every loaded entry's rows once, as text aligned to its destination's
   columns, in files split by destination (one decode of the workbooks, lineage cut).
4. **Write** each destination, a table of Spark's catalog, once, with the union of its
   batches and the chosen strategy: ``truncate``, ``soft_delete`` or ``hash`` (keyless
   change capture). Rows that earlier loads expired are neither read nor written again.
5. **Audit** one row per loaded sheet, **plan moves** of inputs to the archive or failure
   folder, and **finish** every registered file as 'Success' or 'Failed'.

Every write is tagged with the run's key. A rerun of the same runs after a stop skips
the steps whose tag is already in place, so destinations, ledger, audit and moves end
as after one clean run.
"""

from __future__ import annotations

import hashlib
import logging
import time
from contextlib import contextmanager
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.functions.flags import flag_column
from rawloom.functions.text import unify_missing
from rawloom.operators import control as C
from rawloom.operators import loads
from rawloom.plans.landing import Landing, materialize
from rawloom.session import fresh_dir
from rawloom.sources.tables import CatalogTables

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str):
    """Log how long one step of a run took."""
    t0 = time.perf_counter()
    yield
    log.info("ingest step %s took %.2fs", name, time.perf_counter() - t0)

STRATEGIES = ("truncate", "soft_delete", "hash")
REPORT_COLUMNS = ["pipeline_id", "pipeline_name", "entry_index", "source_path", "sheet_name", "destination_table",
                  "rows_loaded", "status", "reason"]
LEDGER = "pipeline_file"
AUDIT = "file_store_metadata"
MOVES = "file_moves"
REPORT = "_report"
STEPS = ("write", "audit", "move", "finish")


def run_key(runs: DataFrame) -> str:
    """A stable key for a set of (pipeline_name, job_run_id) runs (metadata-sized)."""
    pairs = sorted((r[0] or "", r[1] or "") for r in runs.select("pipeline_name", "job_run_id").collect())
    return hashlib.sha256(repr(pairs).encode("utf-8")).hexdigest()[:16]


@dataclass
class RunPlan:
    report: DataFrame       # one row per pipeline or entry, status 'ready', 'failed' or 'skipped'
    ready: DataFrame        # ready entries with their sheet, etl_id and destination
    pipelines: DataFrame    # pipeline_id, pipeline_name, etl_id, state ('ready', 'failed', 'skipped')


def last_report(tables: CatalogTables) -> DataFrame:
    """The report of the last run, with the ``attempt`` that each row is from (see :func:`ingest`)."""
    return tables.read(REPORT)


def unknown_columns(landing: Landing, tables: CatalogTables) -> DataFrame:
    """Entries with a column that their existing destination table lacks (names compared ignoring case)."""
    names = (landing.column_names.filter(F.col("column_name").isNotNull())
             .join(landing.routed.select("pipeline_id", "entry_index", F.lower("table_name").alias("table")),
                   ["pipeline_id", "entry_index"])
             .select("pipeline_id", "entry_index", "table", F.lower("column_name").alias("column"))
             .filter(F.col("table").isNotNull()))
    existing = [r[0] for r in names.select("table").distinct().collect() if tables.exists(r[0])]
    known = landing.spark.createDataFrame([(t, c.lower()) for t in existing for c in tables.read(t).columns],
                                          "table string, column string")
    return (names.join(known.select("table").distinct(), "table", "left_semi").join(known, ["table", "column"], "left_anti")
            .select("pipeline_id", "entry_index").distinct())


def plan_run(landing: Landing, runs: DataFrame, tables: CatalogTables | None = None) -> RunPlan:
    """Validate the named pipelines end to end and report what an ingest would load into ``tables``."""
    etl = C.attach_etl_id(landing.history).select("job_run_id", "etl_id", F.col("status").alias("_etl_status"))
    # One run per pipeline, the one with the largest load id, so that every pipeline is reported once.
    newest = (runs.join(etl, "job_run_id", "left").groupBy("pipeline_name")
              .agg(F.max(F.struct("etl_id", "job_run_id")).alias("run")).select("pipeline_name", "run.job_run_id"))
    named = newest.join(landing.pipelines, "pipeline_name", "left")
    cfg = landing.config.select("pipeline_id", "db_catalog")
    problems = (landing.problems.filter(F.col("problem") != "skipped")
                .groupBy("pipeline_id").agg(F.array_sort(F.collect_set("problem")).alias("_problems")))
    p = (named.join(etl, "job_run_id", "left").join(cfg, "pipeline_id", "left").join(problems, "pipeline_id", "left"))
    etl_problem = (F.when(F.col("_etl_status").isNull(), F.lit("no_etl_id"))
                   .when(F.col("_etl_status") != "ok", F.lit("conflicting_etl_id")))
    all_problems = F.concat(F.when(F.col("pipeline_id").isNull(), F.array(F.lit("unknown_pipeline")))
                            .otherwise(F.coalesce("_problems", F.array().cast("array<string>"))),
                            F.when(etl_problem.isNotNull(), F.array(etl_problem)).otherwise(F.array().cast("array<string>")))
    skipped = F.coalesce(F.col("db_catalog").contains(landing.skip_marker), F.lit(False))
    pipes = materialize(p.select("pipeline_id", "pipeline_name", "etl_id",
                     F.when(skipped, F.lit("skipped")).when(F.size(all_problems) > 0, F.lit("failed"))
                     .otherwise(F.lit("ready")).alias("state"),
                     F.when(skipped, F.lit("skip_marker")).when(F.size(all_problems) > 0, F.array_join(all_problems, ","))
                     .alias("_why")))

    head = pipes.filter(F.col("state") != "ready").select(
        "pipeline_id", "pipeline_name", F.lit(None).cast("int").alias("entry_index"),
        F.lit(None).cast("string").alias("source_path"), F.lit(None).cast("string").alias("sheet_name"),
        F.lit(None).cast("string").alias("destination_table"), F.lit(0).cast("bigint").alias("rows_loaded"),
        F.col("state").alias("status"), F.col("_why").alias("reason"))

    good = pipes.filter(F.col("state") == "ready").select("pipeline_id", "pipeline_name", "etl_id")
    headers, _data = landing.header_and_data
    sel = landing.selected.select("pipeline_id", "entry_index", "sheet_name", F.col("status").alias("_sel"))
    empty = landing.empty_sheets.select("pipeline_id", "entry_index", F.col("reason").alias("_empty"))
    clash = (landing.column_names.filter(F.lower("column_name").isin(*loads.LINEAGE_COLUMNS))
             .select("pipeline_id", "entry_index").distinct().withColumn("_clash", F.lit("lineage_name_clash")))
    unknown = (clash.select("pipeline_id", "entry_index").limit(0) if tables is None else unknown_columns(landing, tables))
    unknown = unknown.withColumn("_unknown", F.lit("unknown_column"))
    e = (landing.routed.select("pipeline_id", "entry_index", "source_path", "table_name")
         .join(good, "pipeline_id")
         .join(sel, ["pipeline_id", "entry_index"], "left")
         .join(empty, ["pipeline_id", "entry_index"], "left")
         .join(clash, ["pipeline_id", "entry_index"], "left")
         .join(unknown, ["pipeline_id", "entry_index"], "left")
         .join(headers.select("pipeline_id", "entry_index", "data_rows"), ["pipeline_id", "entry_index"], "left"))
    # A sheet column named like a lineage column would be overwritten by the stamp: reject it.
    own = (F.when(F.col("_sel") != "ok", F.col("_sel")).when(F.col("_empty").isNotNull(), F.col("_empty"))
           .otherwise(F.coalesce("_clash", "_unknown")))
    e = e.withColumn("_own", own)
    bad = e.groupBy("pipeline_id").agg(F.max(F.col("_own").isNotNull()).alias("_pfail"))
    e = e.join(bad, "pipeline_id")
    entries = materialize(e.select(
        "pipeline_id", "pipeline_name", "entry_index", "source_path", "sheet_name",
        F.col("table_name").alias("destination_table"),
        F.when(F.col("_pfail"), F.lit(0)).otherwise(F.coalesce("data_rows", F.lit(0))).cast("bigint").alias("rows_loaded"),
        F.when(F.col("_pfail"), F.lit("failed")).otherwise(F.lit("ready")).alias("status"),
        F.when(F.col("_pfail"), F.coalesce(F.col("_own"), F.lit("pipeline_failed"))).alias("reason"),
        "etl_id"))
    report = head.unionByName(entries.drop("etl_id")).select(*REPORT_COLUMNS)
    ready = entries.filter(F.col("status") == "ready").select("pipeline_id", "pipeline_name", "entry_index",
                                                              "source_path", "sheet_name", "destination_table",
                                                              "etl_id")
    return RunPlan(report=report, ready=ready, pipelines=pipes.select("pipeline_id", "pipeline_name", "etl_id", "state"))


def dry_run(landing: Landing, runs: DataFrame, tables: CatalogTables | None = None) -> DataFrame:
    """What an ingest (into ``tables``, if given) would do, writing nothing: 'ready' where it would load."""
    return plan_run(landing, runs, tables).report


def _column_layout(landing: Landing, ready: DataFrame) -> tuple[dict[str, list[str]], DataFrame]:
    """Per destination its column list (union by name, ignoring case, in entry order), and
    per entry the cell position feeding each of those columns (-1 for none).

    Column names are schema metadata: a few dozen per entry, so they are collected.
    """
    names = (landing.column_names.filter(F.col("column_name").isNotNull())
             .join(ready.select("pipeline_id", "entry_index", "destination_table"), ["pipeline_id", "entry_index"]))
    rows = names.select("destination_table", "pipeline_id", "entry_index", "position", "column_name") \
        .orderBy("destination_table", "pipeline_id", "entry_index", "position").collect()
    layout: dict[str, list[str]] = {}
    per_entry: dict[tuple, dict[str, int]] = {}
    for r in rows:
        cols = layout.setdefault(r.destination_table, [])
        lower = {c.lower(): c for c in cols}
        name = lower.get(r.column_name.lower())
        if name is None:
            cols.append(r.column_name)
            name = r.column_name
        per_entry.setdefault((r.destination_table, r.pipeline_id, r.entry_index), {})[name] = r.position
    spark = landing.spark
    pos_rows = [(p, e, d, [m.get(c, -1) for c in layout[d]]) for (d, p, e), m in per_entry.items()]
    positions = spark.createDataFrame(pos_rows, "pipeline_id long, entry_index int, destination_table string, "
                                                "positions array<int>")
    return layout, positions


def _lineage_ids(ready: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each ready entry's file id: the newest ledger row of its exact source path."""
    ids = ledger.groupBy(F.col("file_path").alias("source_path")).agg(F.max("file_id").alias("file_id"))
    return ready.join(ids, "source_path", "left")


def stage_batches(landing: Landing, ready: DataFrame, ledger: DataFrame, positions: DataFrame,
                  null_text: str | None = None) -> DataFrame:
    """Write every ready entry's data rows once, aligned to its destination's columns, in a folder per destination."""
    _h, data = landing.header_and_data
    e = _lineage_ids(ready, ledger).join(positions, ["pipeline_id", "entry_index", "destination_table"])
    rows = data.join(e.select("pipeline_id", "entry_index", "destination_table", "etl_id", "file_id", "positions"),
                     ["pipeline_id", "entry_index"])
    vals = F.transform("positions", lambda p: F.when(p >= 0, unify_missing(F.get(F.col("cells"), p), null_text)))
    staged = rows.select("etl_id", "file_id", vals.alias("vals"), "destination_table")
    folder = fresh_dir(landing.spark, "staged")
    # Few files per destination, yet several tasks for a large one.
    staged.hint("rebalance", "destination_table").write.partitionBy("destination_table").parquet(folder)
    return landing.spark.read.schema(staged.schema).parquet(folder)


def _batch_for(staged: DataFrame, table: str, columns: list[str]) -> DataFrame:
    b = staged.filter(F.col("destination_table") == table)
    return b.select(*[F.get(F.col("vals"), i).alias(c) for i, c in enumerate(columns)],
                    F.col("etl_id").cast("bigint").alias("etl_id"), F.col("file_id").cast("bigint").alias("file_id"))


def next_state(strategy: str, target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """A destination's next state under a strategy; a new table takes the batch's schema."""
    if strategy == "truncate":
        if target is not None and (flag := flag_column(target)):
            batch = batch.withColumn(flag, F.lit(False))
        return batch if target is None else loads.truncate_reload(target, batch)
    if target is None:
        first = batch.withColumn(loads.FLAG, F.lit(False))
        return loads.with_row_hash(first) if strategy == "hash" else first
    if strategy == "soft_delete":
        return loads.soft_delete_reload(target, batch)
    return loads.hash_merge(target, batch, "changed")


def write_destinations(tables: CatalogTables, staged: DataFrame, layout: dict[str, list[str]], strategy: str, key: str,
                       parallel: int = 8) -> None:
    """Write every destination of ``layout`` once, several at a time.

    Destinations are independent tables, so their jobs are submitted concurrently from
    driver threads and share the cluster.
    """

    def write(table: str) -> None:
        target = tables.current(table) if tables.exists(table) else None
        batch = _batch_for(staged, table, layout[table])
        if target is not None:  # the table may lack lineage columns and, with add_columns, others
            have = {c.lower() for c in target.columns}
            target = target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in batch.schema if f.name.lower() not in have})
        state = next_state(strategy, target, batch)
        if strategy == "truncate":
            (tables.overwrite if target is None or tables.is_history(table) else tables.replace_rows)(table, state, tag=key)
        else:
            tables.advance(table, state, tag=key)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for f in [pool.submit(write, t) for t in sorted(layout)]:
            f.result()


def _ts(as_of: Column | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else as_of


def apply_moves(spark: SparkSession, moves: DataFrame, landing_root: str, key: str) -> list[tuple[int, str]]:
    """Move a run's input files under ``landing_root``; returns (pipeline_id, path) of failed archive moves.

    Moves are file-system metadata operations, one per input workbook of the run, issued
    from the driver through Hadoop's FileSystem API. They are retry-safe: a source that
    is gone while its destination exists was moved by an earlier attempt. An existing
    destination is never overwritten; the file is archived under ``<name>.<run key>-<digest of its path>``.
    A failed move to the failure folder is ignored.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = landing_root.rstrip("/")
    failed = []
    for r in moves.collect():
        if r.destination is None:
            if r.outcome == "Success":
                failed.append((r.pipeline_id, r.path))
            continue
        src = jvm.org.apache.hadoop.fs.Path(root + r.path)
        dst = jvm.org.apache.hadoop.fs.Path(root + r.destination)
        fs = src.getFileSystem(conf)
        alt = jvm.org.apache.hadoop.fs.Path(root + r.destination + "." + key + "-" + hashlib.sha256(r.path.encode()).hexdigest()[:8])
        ok = False
        try:
            if fs.exists(src):
                fs.mkdirs(dst.getParent())
                ok = fs.rename(src, alt if fs.exists(dst) else dst)
            else:
                ok = fs.exists(dst) or fs.exists(alt)
        except Exception as exc:  # a storage error is a failed move, handled below
            log.warning("moving %s failed: %s", r.path, exc)
        if not ok and r.outcome == "Success":
            failed.append((r.pipeline_id, r.path))
    return failed


def _start_attempt(plan: RunPlan, run: str, tables: CatalogTables, retry_all: bool) -> str:
    """Save the report of a new run, or of the next attempt of an ended one; returns the key of the attempt to work on."""
    last = tables.tag(REPORT) or ""
    status = F.when(F.col("status") == "ready", F.lit("loaded")).otherwise(F.col("status"))
    planned = plan.report.withColumn("status", status)
    if last.partition("+")[0] != run:
        key = f"{run}+1"
        tables.overwrite(REPORT, planned.withColumn("attempt", F.lit(1)), tag=key)
        return key
    if tables.tag(LEDGER) != f"{last}-finished":
        return last
    known, attempt = tables.read(REPORT), int(last.partition("+")[2]) + 1
    again = known.filter(F.col("status") == "failed").select("pipeline_name", "pipeline_id").distinct()
    if not retry_all:
        again = again.join(plan.ready.select("pipeline_id").distinct(), "pipeline_id", "left_semi")
    again = materialize(again.select(F.col("pipeline_name").alias("_name"), F.col("pipeline_id").alias("_id")))
    if again.isEmpty():
        return last
    same = (F.col("pipeline_name") == F.col("_name")) & F.col("pipeline_id").eqNullSafe(F.col("_id"))
    key = f"{run}+{attempt}"
    tables.overwrite(REPORT, known.join(again, same, "left_anti").unionByName(
        planned.join(again, same, "left_semi").withColumn("attempt", F.lit(attempt))), tag=key)
    return key


def _runs_to_plan(runs: DataFrame, run: str, tables: CatalogTables) -> DataFrame | None:
    """The runs whose workbooks an ingest must look at: all at first, later the failed ones; None if all data is written."""
    last, ledger = tables.tag(REPORT) or "", tables.tag(LEDGER)
    if last.partition("+")[0] != run:
        return runs
    known = tables.read(REPORT)
    if ledger == f"{last}-finished":
        failed = known.filter(F.col("status") == "failed").select("pipeline_name").distinct()
        again = materialize(runs.join(failed, "pipeline_name", "left_semi"))
        return None if again.isEmpty() else again
    loaded = known.filter((F.col("attempt") == int(last.partition("+")[2])) & (F.col("status") == "loaded"))
    names = [r[0] for r in loaded.select(F.lower("destination_table")).distinct().collect()]
    if ledger != f"{last}-registered" or any(tables.tag(name) != last for name in names):
        return runs
    for name in names:
        tables.complete(name)
    return None


def ingest(landing: Landing, runs: DataFrame, tables: CatalogTables, strategy: str, as_of: Column | str | None = None,
           null_text: str | None = None, landing_root: str | None = None, raise_on_failure: bool = False,
           last_step: str = "finish", retry_all: bool = False, add_columns: bool = False) -> DataFrame:
    """Run the ingest and return its report ('loaded', 'failed', 'skipped' per row).

    With ``landing_root`` (the folder the landing paths are relative to) the inputs are
    moved to their archive or failure folders after data and audit are written; a failed
    archive move fails the run (its files end 'Failed' and an error is raised). With
    ``raise_on_failure`` a run with failed pipelines also ends in an error, after data, audit
    and ledger are complete, so that a scheduler sees it. ``last_step`` (one of ``STEPS``) ends
    the run early; calling again with the same runs goes on from there.

    Calling again with the same runs after they ended looks at the files anew: loads that failed and are
    ready now are tried in a further attempt, or with ``retry_all`` every failed load. Loads that
    succeeded are never repeated. ``add_columns`` adds sheet columns that an existing table lacks to
    the table; otherwise they fail their pipeline.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if last_step not in STEPS:
        raise ValueError(f"last_step must be one of {STEPS}")
    spark = landing.spark
    ts = _ts(as_of)
    with _step("plan"):
        run = run_key(runs)
        due = _runs_to_plan(runs, run, tables)
        if due is None:
            plan, key = None, tables.tag(REPORT)
        else:
            landing = landing if due is runs else landing.for_pipelines(due)
            plan = plan_run(landing, due, None if add_columns else tables)
            key = _start_attempt(plan, run, tables, retry_all)
        whole = tables.read(REPORT)
        report = whole.filter(F.col("attempt") == int(key.partition("+")[2])).drop("attempt")
        whole = whole.drop("attempt")

    # 2. register inputs of pipelines that passed configuration
    if not tables.exists(LEDGER):
        tables.overwrite(LEDGER, landing.ledger)
    registered = report.filter(F.col("entry_index").isNotNull() | (F.col("status") == "loaded")).select("pipeline_id").distinct()
    files = materialize(landing.source_files.join(registered, "pipeline_id"))
    with _step("register"):
        if tables.tag(LEDGER) not in (f"{key}-registered", f"{key}-finished"):
            arrivals = files.join(plan.pipelines, "pipeline_id").groupBy("path").agg(F.max("etl_id").alias("etl_id"))
            tables.overwrite(LEDGER, C.register_files(tables.read(LEDGER), arrivals, ts, None), tag=f"{key}-registered")
        ledger = tables.read(LEDGER)

    # 3-4. stage once, then one write per destination that this run has not written yet
    if plan is not None:
        # A rerun loads what this attempt first reported, even if an input was mended in between.
        reported = report.filter(F.col("status") == "loaded").select("pipeline_id").distinct()
        ready = (plan.ready.join(reported, "pipeline_id", "left_semi")
                 .withColumn("destination_table", F.lower("destination_table")))
        layout, positions = _column_layout(landing, ready)
        for table in layout:
            if tables.tag(table) == key:
                tables.complete(table)
        layout = {t: columns for t, columns in layout.items() if tables.tag(t) != key}
        if layout:
            with _step("stage"):
                staged = stage_batches(landing, ready.filter(F.col("destination_table").isin(*layout)), ledger, positions, null_text)
            with _step("write"):
                write_destinations(tables, staged, layout, strategy, key)
    if last_step == "write":
        return whole

    # 5. audit (a failure is only a warning), moves, finish the ledger
    if tables.tag(AUDIT) != key:
        try:
            audit = tables.read(AUDIT) if tables.exists(AUDIT) else landing.audit
            tables.overwrite(AUDIT, audit.unionByName(C.audit_rows(report, ts)), tag=key)
        except Exception as exc:  # the audit must never fail a load that already wrote data
            log.warning("audit append failed (run goes on): %s", exc)
    if last_step == "audit":
        return whole

    outcome = report.groupBy("pipeline_id").agg(
        F.when(F.max(F.col("status") == "failed"), F.lit("Failed")).otherwise(F.lit("Success")).alias("outcome"))
    moves = (C.archive_destinations(files.select("pipeline_id", "path"), landing.config)
             .join(outcome, "pipeline_id")
             .select("pipeline_id", "path", F.when(F.col("outcome") == "Success", F.col("archive_path"))
                     .otherwise(F.col("failure_path")).alias("destination"), "outcome"))
    # Pipelines may share an input: it moves once, as a failure if it failed for any of them.
    moves = (moves.groupBy("path").agg(F.min(F.struct("outcome", "pipeline_id", "destination")).alias("move"))
             .select("move.pipeline_id", "path", "move.destination", "move.outcome"))
    if tables.tag(MOVES) != key:
        tables.overwrite(MOVES, moves, tag=key)
    move_failures: list[tuple[int, str]] = []
    if landing_root is not None:
        with _step("move"):
            move_failures = apply_moves(spark, tables.read(MOVES), landing_root, key)
    if last_step == "move":
        return whole
    if move_failures:
        failed_ids = spark.createDataFrame([(p,) for p, _ in move_failures], "pipeline_id long").distinct()
        outcome = outcome.join(failed_ids.withColumn("_mf", F.lit(True)), "pipeline_id", "left").select(
            "pipeline_id", F.when(F.col("_mf"), F.lit("Failed")).otherwise(F.col("outcome")).alias("outcome"))

    if tables.tag(LEDGER) != f"{key}-finished":
        # The newest row of each path is the one that this run registered.
        new_ids = ledger.groupBy("file_path").agg(F.max("file_id").alias("file_id"))
        per_file = (files.join(outcome, "pipeline_id").groupBy(F.col("path").alias("file_path"))
                    .agg(F.when(F.max(F.col("outcome") == "Failed"), F.lit("Failed")).otherwise(F.lit("Success"))
                         .alias("outcome")))
        outs = new_ids.join(per_file, "file_path").select("file_id", "outcome")
        tables.overwrite(LEDGER, C.set_file_status(ledger, outs), tag=f"{key}-finished")
    if move_failures:
        raise RuntimeError(f"archive moves failed after the data was written: {move_failures}")
    if raise_on_failure:
        raise_for_failures(whole)
    return whole


def raise_for_failures(report: DataFrame) -> None:
    """End in an error if the report of an ingest holds failed pipelines."""
    failed = report.filter(F.col("status") == "failed").select("pipeline_name").distinct()
    if count := failed.count():
        raise RuntimeError(f"{count} pipelines failed, among them {[r[0] for r in failed.limit(10).collect()]}")


def audit_preview(landing: Landing, runs: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """The audit rows an ingest of ``runs`` would append, computed without writing."""
    report = dry_run(landing, runs).withColumn(
        "status", F.when(F.col("status") == "ready", F.lit("loaded")).otherwise(F.col("status")))
    return C.audit_rows(report, _ts(as_of))


def run_ingest(spark: SparkSession, base_dir: str, runs: DataFrame, strategy: str, tables: CatalogTables,
               as_of: Column | str | None = None, null_text: str | None = None,
               landing_root: str | None = None, raise_on_failure: bool = False, last_step: str = "finish",
               retry_all: bool = False, add_columns: bool = False, apply_footer: bool = False) -> DataFrame:
    """Ingest ``runs`` into ``tables``; ``apply_footer`` leaves out the footer rows that mappings exclude.

    Control tables come from ``base_dir``. The landing area is the ``workbook_files``
    table there, or, with ``landing_root``, the workbook files under that folder (read
    with ``binaryFile``, paths relative to it), which are then moved after the run.
    """
    files = None
    if landing_root is not None:
        from rawloom.sources.workbooks import read_landing

        files = read_landing(spark, landing_root)
    landing = Landing(spark, base_dir, files=files, apply_footer=apply_footer).for_pipelines(runs)
    return ingest(landing, runs, tables, strategy, as_of, null_text, landing_root, raise_on_failure, last_step, retry_all, add_columns)
