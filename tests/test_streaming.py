"""Structured Streaming jobs: landing scan and batch merge."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from rawloom.plans import history
from rawloom.sources import workbooks as W
from rawloom.sources.tables import fresh_tables, load_table
from rawloom.streaming import landing, merge
from tests.xlsx_samples import sample_workbook


def _put(folder, rel, data, mtime):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    os.utime(path, (mtime, mtime))


def _rows(df):
    return Counter((r.path, r.sheet_index, r.sheet_name, r.row_index, tuple(r.cells) if r.cells is not None else None,
                    r.error is not None) for r in df.collect())


def test_landing_scan_stream_restarts_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, sink, ckpt = f"{base}/landing", f"{base}/grid", f"{base}/ckpt"
    _put(folder, "p1/a.xlsx", sample_workbook(), 1_700_000_000)
    _put(folder, "p1/b c's.xlsx", sample_workbook(date1904=True), 1_700_000_100)
    landing.start_landing_scan(spark, folder, sink, ckpt, files_per_batch=1).awaitTermination()
    first = _rows(landing.read_landing_grid(spark, sink))
    # a late file (older than the ones seen) and a corrupt one arrive; the stream restarts
    _put(folder, "p2/late.xlsx", sample_workbook(), 1_600_000_000)
    _put(folder, "p2/broken.xlsx", b"this is not a workbook", 1_700_000_200)
    landing.start_landing_scan(spark, folder, sink, ckpt, files_per_batch=1).awaitTermination()
    landing.start_landing_scan(spark, folder, sink, ckpt, files_per_batch=1).awaitTermination()
    got = _rows(landing.read_landing_grid(spark, sink))
    files = spark.createDataFrame(
        [(p, d) for p, d in [("/p1/a.xlsx", sample_workbook()), ("/p1/b c's.xlsx", sample_workbook(date1904=True)),
                             ("/p2/late.xlsx", sample_workbook()), ("/p2/broken.xlsx", b"this is not a workbook")]],
        "path string, content binary")
    want = _rows(W.scan_workbooks(files))
    assert got == want
    assert sum(first.values()) < sum(got.values())


def test_many_small_workbooks_share_one_micro_batch(spark, tmp_path):
    for i in range(70):
        _put(f"{tmp_path}/landing", f"p/{i}.xlsx", b"this is not a workbook", 1_700_000_000 + i)
    landing.start_landing_scan(spark, f"{tmp_path}/landing", f"{tmp_path}/grid", f"{tmp_path}/state").awaitTermination()
    assert [d for d in os.listdir(f"{tmp_path}/grid") if d.startswith("batch_id=")] == ["batch_id=0"]
    assert landing.read_landing_grid(spark, f"{tmp_path}/grid").select("path").distinct().count() == 70


def test_stream_merge_of_one_load_after_another_equals_replay(spark, odd, tmp_path):
    tables = fresh_tables(spark, "stream_merge")
    tables.overwrite("bronze_perf", load_table(spark, odd, "bronze_perf"))
    incoming = load_table(spark, odd, "incoming_perf")
    for load in [r[0] for r in incoming.select("etl_id").distinct().orderBy("etl_id").collect()]:
        incoming.filter(F.col("etl_id").eqNullSafe(F.lit(load))).write.mode("append").parquet(f"{tmp_path}/batches")
        merge.start_incoming_merge(spark, f"{tmp_path}/batches", tables, "bronze_perf", f"{tmp_path}/state").awaitTermination()
    replayed = history.replay_incoming_batches(spark, odd)
    assert Counter(tuple(r) for r in tables.read("bronze_perf").collect()) == Counter(tuple(r) for r in replayed.collect())


def test_merged_loads_keep_expired_rows_apart(spark, tmp_path):
    tables = fresh_tables(spark, "merge_history")
    columns = "a string, etl_id long, file_id long"
    tables.overwrite("raw", spark.createDataFrame([("x", 1, 1, "false"), ("y", 1, 1, "True")], columns + ", IS_DELETED string"))
    for load, value in ((2, "x"), (3, "z")):
        merge.apply_batch(tables, "raw", spark.createDataFrame([(value, load, load)], columns))
    assert tables.is_history("raw")
    assert [tuple(r)[:4] for r in tables.current("raw").collect()] == [("z", 3, 3, False)]
    assert sorted((r.a, r.etl_id, r.is_deleted) for r in tables.read("raw").collect()) == [("x", 1, True), ("y", 1, True), ("z", 3, False)]
