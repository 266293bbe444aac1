"""The command line runs reports and dry runs against a folder of tables."""

from __future__ import annotations

import tempfile

from rawloom.__main__ import _reports, main


def test_reports_are_the_public_jobs():
    names = _reports()
    assert "validate_load_config" in names and "hash_merge_changed" in names
    assert not any(n.startswith("_") for n in names)


def test_report_and_dry_run_write_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["report", "load_snapshot_counts", "--tables", sf001, "--out", f"{out}/counts"]) == 0
    assert spark.read.parquet(f"{out}/counts").count() > 0
    assert main(["dry-run", "--tables", sf001, "--run", "fin_plan_0000005=0daec6b300d21b59",
                 "--out", f"{out}/plan"]) == 0
    assert spark.read.parquet(f"{out}/plan").columns[-2:] == ["status", "reason"]


def test_publish_and_backfill_a_list_of_tables(spark):
    from rawloom.sources.tables import fresh_tables

    raw, external = fresh_tables(spark, "cli_raw"), fresh_tables(spark, "cli_external")
    for name in ("a.b.One", "a.b.Two"):
        raw.overwrite(name, spark.createDataFrame([(name, "false", 7), ("old", "true", 6)], "x string, is_deleted string, etl_id long"))
    tables = ["--table", "a.b.One", "--table", "a.b.Two"]
    assert main(["publish", "--source", raw.database, "--target", external.database, *tables]) == 0
    assert [tuple(r) for r in external.read("a.b.two").collect()] == [("a.b.Two", "false", -1)]
    assert main(["backfill", "--source", external.database, "--target", raw.database, *tables]) == 0
    assert sorted(tuple(r) for r in raw.read("a.b.One").collect()) == [
        ("a.b.One", "false", -1), ("a.b.One", "false", 7), ("old", "true", 6)]
