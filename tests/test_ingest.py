"""The ingest job end to end on the test tables: dry-run law, ledger, audit and restart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rawloom.plans import ingest
from rawloom.plans.landing import Landing
from rawloom.sources.tables import fresh_tables

AS_OF = "2024-03-15 12:00:00"


def _runs(spark, folder):
    """Every pipeline paired with one run id of the history, in id order."""
    p = spark.read.parquet(f"{folder}/pipeline.parquet").withColumn("_i", F.row_number().over(Window.orderBy("pipeline_id")))
    h = spark.read.parquet(f"{folder}/pipeline_history.parquet").select("job_run_id").distinct() \
        .withColumn("_i", F.row_number().over(Window.orderBy("job_run_id")))
    return p.join(h, "_i").select("pipeline_name", "job_run_id")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("strategy", ["hash"])
def test_ingest_agrees_with_dry_run_and_restarts_cleanly(spark, sf001, strategy):
    runs = _runs(spark, sf001)
    landing = Landing(spark, sf001)
    planned = ingest.dry_run(landing, runs)
    store = fresh_tables(spark, "ingest_test")
    report = ingest.ingest(landing, runs, store, strategy, AS_OF)

    # law: same rows as the dry run except the status word
    relabel = F.when(F.col("status") == "ready", F.lit("loaded")).otherwise(F.col("status")).alias("status")
    cols = [c if c != "status" else relabel for c in planned.columns]
    assert _rows(planned.select(*cols)) == _rows(report)

    loaded = report.filter(F.col("status") == "loaded").collect()
    failed_pipes = {r.pipeline_id for r in report.filter(F.col("status") == "failed").collect()}
    assert all(r.pipeline_id not in failed_pipes for r in loaded)

    # every file registered by this run ends Success or Failed, none is left Active
    ledger = store.read(ingest.LEDGER)
    new = ledger.filter(F.col("created_date") == F.to_timestamp(F.lit(AS_OF)))
    assert new.count() > 0
    assert {r.file_status for r in new.collect()} <= {"Success", "Failed", "Deleted"}
    assert new.filter(F.col("file_status") == "Active").count() == 0

    # one audit row per loaded sheet
    audit = store.read(ingest.AUDIT)
    before = landing.audit.count()
    assert audit.count() == before + len(loaded)

    # each destination holds exactly its loaded rows as active rows
    for r in loaded:
        table = store.read(r.destination_table)
        assert table.filter(~F.col("is_deleted")).count() == sum(
            x.rows_loaded for x in loaded if x.destination_table == r.destination_table)

    # a restart of the same runs changes nothing
    snap = {t: _rows(store.read(t)) for t in [ingest.LEDGER, ingest.AUDIT] + [r.destination_table for r in loaded]}
    again = ingest.ingest(Landing(spark, sf001), runs, store, strategy, AS_OF)
    assert _rows(again) == _rows(report)
    for t, rows in snap.items():
        assert _rows(store.read(t)) == rows, t


def test_ingest_from_a_landing_folder_moves_inputs(spark):
    import datetime as dt
    import os
    import tempfile

    from tests.xlsx_samples import sample_workbook

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables, root = f"{base}/tables", f"{base}/landing"
    os.makedirs(f"{root}/in/p1")
    with open(f"{root}/in/p1/it's book.xlsx", "wb") as fh:
        fh.write(sample_workbook())
    mapping = '[{"destination_table": "db.Fact", "sheet_name": "data"}]'
    spark.createDataFrame([(1, "p1")], "pipeline_id long, pipeline_name string").write.parquet(f"{tables}/pipeline.parquet")
    spark.createDataFrame([(1, "workbook_path", "/in/p1/it's book.xlsx"), (1, "db_catalog", "cat.s"),
                           (1, "sheet_mapping", mapping), (1, "archive_folder", "/archive/p1//"),
                           (1, "failure_folder", "/failed/p1")],
                          "pipeline_id long, variable_name string, variable_value string") \
        .write.parquet(f"{tables}/pipeline_parameter.parquet")
    spark.createDataFrame([("run-1", 5)], "job_run_id string, etl_id long").write.parquet(
        f"{tables}/pipeline_history.parquet")
    spark.createDataFrame([(1, 1, "old.xlsx", "/in/p1/old.xlsx", dt.date(2024, 1, 1), True, "Success",
                            dt.datetime(2024, 1, 1))],
                          "file_id long, etl_id long, file_name string, file_path string, file_date date, "
                          "file_import boolean, file_status string, created_date timestamp_ntz") \
        .write.parquet(f"{tables}/pipeline_file.parquet")
    spark.createDataFrame([], "pipeline_name string, file_name string, sheet_name string, destination_table string, "
                              "load_year int, load_month int").write.parquet(f"{tables}/file_store_metadata.parquet")
    runs = spark.createDataFrame([("p1", "run-1")], "pipeline_name string, job_run_id string")
    store = fresh_tables(spark, "landing_folder")

    report = ingest.run_ingest(spark, tables, runs, "soft_delete", store, AS_OF, landing_root=root).collect()
    assert [(r.status, r.sheet_name, r.destination_table, r.rows_loaded) for r in report] == [
        ("loaded", "Data 2024", "cat.s.Fact", 4)]
    assert os.path.exists(f"{root}/archive/p1/it's book.xlsx")
    assert not os.path.exists(f"{root}/in/p1/it's book.xlsx")
    fact = store.read("cat.s.Fact")
    assert fact.columns == ["Region", "Net_Revenue", "Unnamed_2", "When", "Unnamed_4", "etl_id", "file_id",
                            "is_deleted"]
    assert fact.count() == 4
    ledger = {r.file_path: (r.file_status, r.etl_id) for r in store.read(ingest.LEDGER).collect()}
    assert ledger["/in/p1/it's book.xlsx"] == ("Success", 5)
    assert store.read(ingest.AUDIT).count() == 1

    again = ingest.run_ingest(spark, tables, runs, "soft_delete", store, AS_OF, landing_root=root).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in report]
    assert store.read("cat.s.Fact").count() == 4


def test_restart_after_every_stop_ends_as_one_clean_run(spark, sf001):
    runs = _runs(spark, sf001)
    clean, stopped = fresh_tables(spark, "clean"), fresh_tables(spark, "stopped")
    ingest.ingest(Landing(spark, sf001), runs, clean, "soft_delete", AS_OF)
    landing = Landing(spark, sf001)
    for step in ("write", "audit", "move"):
        ingest.ingest(landing, runs, stopped, "soft_delete", AS_OF, last_step=step)
        assert stopped.read(ingest.LEDGER).filter(
            (F.col("file_status") == "Active") & (F.col("created_date") == F.to_timestamp(F.lit(AS_OF)))).count() > 0
    ingest.ingest(landing, runs, stopped, "soft_delete", AS_OF)
    loaded = {r.destination_table for r in clean.read("_report").filter(F.col("status") == "loaded").collect()}
    for t in [ingest.LEDGER, ingest.AUDIT, ingest.MOVES, *loaded]:
        assert _rows(stopped.read(t)) == _rows(clean.read(t)), t


def test_sheet_column_named_like_lineage_fails_its_pipeline(spark):
    import datetime as dt
    import tempfile

    from tests.xlsx_samples import workbook

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = f"{base}/tables"
    sheet = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Site</t></is></c><c r="B1" t="inlineStr"><is><t>ETL ID</t>'
             '</is></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>S1</t></is></c><c r="B2"><v>3</v></c></row>')
    files = spark.createDataFrame([("/in/clash.xlsx", dt.datetime(2024, 3, 1), 1, workbook([("Data", sheet)], []))],
                                  "path string, modification_time timestamp_ntz, length long, content binary")
    files.write.parquet(f"{tables}/workbook_files.parquet")
    spark.createDataFrame([(1, "p1")], "pipeline_id long, pipeline_name string").write.parquet(f"{tables}/pipeline.parquet")
    spark.createDataFrame([(1, "workbook_path", "/in/clash.xlsx"), (1, "db_catalog", "c.s"),
                           (1, "sheet_mapping", '[{"destination_table": "T"}]'), (1, "archive_folder", "/a"),
                           (1, "failure_folder", "/f")], "pipeline_id long, variable_name string, variable_value string") \
        .write.parquet(f"{tables}/pipeline_parameter.parquet")
    spark.createDataFrame([("r1", 5)], "job_run_id string, etl_id long").write.parquet(f"{tables}/pipeline_history.parquet")
    runs = spark.createDataFrame([("p1", "r1")], "pipeline_name string, job_run_id string")
    report = ingest.dry_run(Landing(spark, tables), runs).collect()
    assert [(r.status, r.reason) for r in report] == [("failed", "lineage_name_clash")]


def test_unknown_column_fails_only_its_own_pipeline(spark, tmp_path):
    import datetime as dt

    from tests.xlsx_samples import sample_workbook

    tables = str(tmp_path)
    book = (dt.datetime(2024, 3, 1), 1, sample_workbook())
    spark.createDataFrame([("/in/a.xlsx", *book), ("/in/b.xlsx", *book)],
                          "path string, modification_time timestamp_ntz, length long, content binary") \
        .write.parquet(f"{tables}/workbook_files.parquet")
    spark.createDataFrame([(1, "a"), (2, "b")], "pipeline_id long, pipeline_name string").write.parquet(f"{tables}/pipeline.parquet")
    settings = [(i, k, v) for i, n in ((1, "a"), (2, "b")) for k, v in {
        "workbook_path": f"/in/{n}.xlsx", "db_catalog": "c.s", "archive_folder": "/a", "failure_folder": "/f",
        "sheet_mapping": f'[{{"destination_table": "{n}", "sheet_name": "data"}}]'}.items()]
    spark.createDataFrame(settings, "pipeline_id long, variable_name string, variable_value string") \
        .write.parquet(f"{tables}/pipeline_parameter.parquet")
    spark.createDataFrame([("r1", 5)], "job_run_id string, etl_id long").write.parquet(f"{tables}/pipeline_history.parquet")
    runs = spark.createDataFrame([("a", "r1"), ("b", "r1")], "pipeline_name string, job_run_id string")
    store = fresh_tables(spark, "unknown_column")
    store.overwrite("c.s.a", spark.createDataFrame([("x", 1)], "region string, etl_id long"))
    report = ingest.dry_run(Landing(spark, tables), runs, store).collect()
    assert {(r.pipeline_name, r.status, r.reason) for r in report} == {("a", "failed", "unknown_column"), ("b", "ready", None)}


def test_inputs_are_told_by_content_not_by_name(spark, tmp_path):
    from rawloom.sources import workbooks
    from tests.xlsx_samples import sample_workbook

    for name in ("UPPER.XLSX", "no_suffix", "notes.txt"):
        (tmp_path / name).write_bytes(b"plain text" if name == "notes.txt" else sample_workbook())
    sheets = workbooks.list_sheets(workbooks.read_landing(spark, str(tmp_path))).collect()
    assert {r.path for r in sheets if r.error is None} == {"/UPPER.XLSX", "/no_suffix"}
    assert [r.path for r in sheets if r.error is not None] == ["/notes.txt"]


def test_arriving_files_keep_their_own_load_id(spark):
    from pyspark.sql import functions as F

    from rawloom.operators import control

    ledger = spark.createDataFrame([], "file_id long, etl_id long, file_name string, file_path string, file_date date, "
                                       "file_import boolean, file_status string, created_date timestamp")
    arrivals = spark.createDataFrame([("/a/x.xlsx", 13), ("/b/y.xlsx", 32)], "path string, etl_id long")
    rows = control.register_files(ledger, arrivals, F.to_timestamp(F.lit("2024-03-15 12:00:00")), None).collect()
    assert {r.file_path: r.etl_id for r in rows} == {"/a/x.xlsx": 13, "/b/y.xlsx": 32}


def test_doubles_render_in_shortest_form(spark):
    from pyspark.sql import types as T

    from rawloom.functions.text import render_text

    df = spark.createDataFrame([(1e23,), (1.5e10,), (0.0001,), (2.0,)], "x double")
    got = [r[0] for r in df.select(render_text(df.x, T.DoubleType())).collect()]
    assert got == ["1" + "0" * 23 + ".0", "15000000000.0", "0.0001", "2.0"]


def _small_landing(spark, folder: str, books: dict[str, bytes], loads: list[str]) -> None:
    """Tables of a landing area with one load per name, whose workbook is /in/<name>.xlsx, and load ids by run."""
    import datetime as dt

    spark.createDataFrame([(f"/in/{n}.xlsx", dt.datetime(2024, 3, 1), len(b), b) for n, b in books.items()],
                          "path string, modification_time timestamp_ntz, length long, content binary") \
        .write.mode("overwrite").parquet(f"{folder}/workbook_files.parquet")
    spark.createDataFrame(list(enumerate(loads)), "pipeline_id long, pipeline_name string").write.mode("overwrite").parquet(f"{folder}/pipeline.parquet")
    settings = [(i, k, v) for i, n in enumerate(loads) for k, v in {
        "workbook_path": f"/in/{n}.xlsx", "db_catalog": "c.s", "archive_folder": "/a", "failure_folder": "/f",
        "sheet_mapping": f'[{{"destination_table": "{n}", "sheet_name": "data"}}]'}.items()]
    spark.createDataFrame(settings, "pipeline_id long, variable_name string, variable_value string") \
        .write.mode("overwrite").parquet(f"{folder}/pipeline_parameter.parquet")
    spark.createDataFrame([("run-9", 5), ("run-10", 6)], "job_run_id string, etl_id long") \
        .write.mode("overwrite").parquet(f"{folder}/pipeline_history.parquet")
    spark.createDataFrame([], "file_id long, etl_id long, file_name string, file_path string, file_date date, file_import boolean, "
                              "file_status string, created_date timestamp_ntz").write.mode("overwrite").parquet(f"{folder}/pipeline_file.parquet")
    spark.createDataFrame([], "pipeline_name string, file_name string, sheet_name string, destination_table string, load_year int, "
                              "load_month int").write.mode("overwrite").parquet(f"{folder}/file_store_metadata.parquet")


def test_a_missing_workbook_loads_once_it_has_arrived(spark, tmp_path):
    from tests.xlsx_samples import sample_workbook

    folder, book = str(tmp_path), sample_workbook()
    runs = spark.createDataFrame([("a", "run-9"), ("a", "run-10"), ("b", "run-10"), ("lost", "run-9")],
                                 "pipeline_name string, job_run_id string")
    store = fresh_tables(spark, "retry")

    def run(books: dict[str, bytes]) -> set[tuple]:
        _small_landing(spark, folder, books, ["a", "b"])
        return {(r.pipeline_name, r.status, r.reason) for r in ingest.run_ingest(spark, folder, runs, "hash", store, AS_OF).collect()}

    lost = ("lost", "failed", "unknown_pipeline")
    assert run({"a": book}) == {("a", "loaded", None), ("b", "failed", "missing_file"), lost}
    assert store.read(ingest.LEDGER).count() == 2
    assert run({"a": book, "b": book}) == {("a", "loaded", None), ("b", "loaded", None), lost}
    assert run({"a": book, "b": book}) == {("a", "loaded", None), ("b", "loaded", None), lost}
    assert {(r.pipeline_name, r.attempt) for r in ingest.last_report(store).collect()} == {("a", 1), ("b", 2), ("lost", 1)}
    assert sorted((r.file_path, r.file_status) for r in store.read(ingest.LEDGER).collect()) == [
        ("/in/a.xlsx", "Success"), ("/in/b.xlsx", "Deleted"), ("/in/b.xlsx", "Success")]
    assert store.read(ingest.AUDIT).count() == 2 and store.read("c.s.a").count() == store.read("c.s.b").count() == 4
    assert {r.etl_id for r in store.read("c.s.a").collect()} == {6}  # run-10 is newer than run-9


@pytest.mark.parametrize("strategy", ["truncate", "hash"])
def test_ingest_into_a_table_made_by_plain_sql(spark, tmp_path, strategy):
    from tests.xlsx_samples import sample_workbook

    folder = str(tmp_path)
    _small_landing(spark, folder, {"a": sample_workbook()}, ["a"])
    store = fresh_tables(spark, "plain_sql")
    name = store.full_name("c.s.a")
    spark.sql(f"CREATE TABLE {name} (region STRING, Old STRING, IS_DELETED STRING) USING parquet")
    spark.sql(f"INSERT INTO {name} VALUES ('x', 'y', 'False'), ('x', 'z', NULL)")
    runs = spark.createDataFrame([("a", "run-9")], "pipeline_name string, job_run_id string")
    report = ingest.run_ingest(spark, folder, runs, strategy, store, AS_OF, add_columns=True).collect()
    assert [(r.status, r.rows_loaded) for r in report] == [("loaded", 4)]
    table = spark.table(name)
    assert table.columns[:3] == ["region", "Old", "IS_DELETED"] and "Net_Revenue" in table.columns
    old = {(r.Old, r.IS_DELETED) for r in table.filter("Old is not null").collect()}
    assert old == (set() if strategy == "truncate" else {("y", "true"), ("z", "true")})
    assert table.filter("etl_id = 5").count() == 4


def test_restart_with_all_data_written_reads_no_workbook(spark, tmp_path, monkeypatch):
    from tests.xlsx_samples import sample_workbook

    _small_landing(spark, str(tmp_path), {"a": sample_workbook()}, ["a"])
    runs, store = spark.createDataFrame([("a", "run-9")], "pipeline_name string, job_run_id string"), fresh_tables(spark, "written")
    ingest.run_ingest(spark, str(tmp_path), runs, "hash", store, AS_OF, last_step="write")
    monkeypatch.setattr(ingest, "plan_run", None)
    assert [r.status for r in ingest.run_ingest(spark, str(tmp_path), runs, "hash", store, AS_OF).collect()] == ["loaded"]
    assert [r.file_status for r in store.read(ingest.LEDGER).collect()] == ["Success"] and store.read("c.s.a").count() == 4


def test_further_attempt_looks_only_at_failed_loads(spark, tmp_path, monkeypatch):
    from tests.xlsx_samples import sample_workbook

    folder, seen, plan_run = str(tmp_path), [], ingest.plan_run
    runs, store = spark.createDataFrame([("a", "run-9"), ("b", "run-10")], "pipeline_name string, job_run_id string"), fresh_tables(spark, "again")

    def noted(landing, due, tables):
        seen.append(({r[0] for r in due.select("pipeline_name").collect()}, {r.path for r in landing.listing.collect()}))
        return plan_run(landing, due, tables)

    monkeypatch.setattr(ingest, "plan_run", noted)
    for books in ({"a": sample_workbook()}, {"a": sample_workbook(), "b": sample_workbook()}):
        _small_landing(spark, folder, books, ["a", "b"])
        ingest.run_ingest(spark, folder, runs, "hash", store, AS_OF)
    assert seen == [({"a", "b"}, {"/in/a.xlsx"}), ({"b"}, {"/in/b.xlsx"})]
    assert {(r.pipeline_name, r.status, r.attempt) for r in ingest.last_report(store).collect()} == {("a", "loaded", 1), ("b", "loaded", 2)}
