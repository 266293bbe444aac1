"""Control-table operators and sheet selection on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rawloom.operators import control as C
from rawloom.operators import sheets as S


@pytest.mark.parametrize("text, valid, n", [
    (None, None, None), ("", False, None), ("[]", False, None), ("{}", False, None), ("[1]", False, None),
    ('[{"destination_table": ""}]', False, None), ('[{"destination_table": 5}]', False, None),
    ('[{"destination_table": "t"', False, None), ('[{"destination_table": "t", "x": 1}]', True, 1),
    ('[{"destination_table": "a"}, {"destination_table": "b", "sheet_name": "S"}]', True, 2),
])
def test_parse_mapping_validity(text, valid, n):
    p = C.parse_mapping_text(text)
    if valid is None:
        assert p is None
    else:
        assert p["valid"] is valid
        assert (len(p["entries"]) if p["entries"] else None) == n


def test_parse_mapping_fields():
    p = C.parse_mapping_text('[{"destination_table": "t", "header_rows_to_skip": [0, 1], "footer_rows_to_skip": 1,'
                             ' "workbook_path": "/w.xlsx"}, {"destination_table": "u", "header_rows_to_skip": 2,'
                             ' "footer_rows_to_skip": true}]')
    assert p["entries"][0]["header_rows_to_skip"] == "[0,1]"
    assert p["entries"][0]["footer_rows_to_skip"] == 1
    assert p["entries"][1]["header_rows_to_skip"] == "2"
    assert p["entries"][1]["footer_rows_to_skip"] is None


def _config_tables(spark):
    pipelines = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "dup"), (4, "dup"), (5, "legacy")],
                                      "pipeline_id long, pipeline_name string")
    mapping = '[{"destination_table": "db.Fees (%)", "sheet_name": "Sales"}, {"destination_table": "2024 - Plan",' \
              ' "workbook_path": "/l/o\'v.xlsx"}]'
    params = []
    for pid in (1, 3, 4, 5):
        params += [(pid, "workbook_path", f"/l/m{pid}.xlsx"), (pid, "db_catalog", "cat.sch"),
                   (pid, "sheet_mapping", mapping), (pid, "archive_folder", "/a//"), (pid, "failure_folder", "/f")]
    params += [(1, "workbook_path", f"/l/m1.xlsx"), (1, "owner_email", "someone@example.invalid"),
               (2, "workbook_path", "/x"), (2, "workbook_path", "/y"), (2, "db_catalog", ""),
               (2, "sheet_mapping", "[]"), (5, "db_catalog", "cat_legacy.s"), (9, "workbook_path", "/orphan.xlsx")]
    return pipelines, spark.createDataFrame(params, "pipeline_id long, variable_name string, variable_value string")


def test_config_and_validation(spark):
    pipes, params = _config_tables(spark)
    cfg = {r.pipeline_id: r for r in C.pipeline_config(pipes, params).collect()}
    assert cfg[1].workbook_path == "/l/m1.xlsx" and cfg[1].conflicts == []
    assert cfg[2].workbook_path is None and cfg[2].conflicts == ["workbook_path"]
    assert cfg[2].db_catalog == ""
    assert cfg[5].db_catalog is None and cfg[5].conflicts == ["db_catalog"]
    problems = {(r.pipeline_id, r.problem) for r in C.validate_config(pipes, params).collect()}
    assert (2, "conflicting_workbook_path") in problems
    assert (2, "missing_db_catalog") in problems and (2, "invalid_mapping") in problems
    assert (2, "missing_archive_folder") in problems
    assert {(3, "duplicate_name"), (4, "duplicate_name")} <= problems
    assert (5, "conflicting_db_catalog") in problems
    assert not any(p == 1 for p, _ in problems)


def test_entries_routes_and_sources(spark):
    pipes, params = _config_tables(spark)
    cfg = C.pipeline_config(pipes, params)
    entries = C.expand_sheet_mapping(cfg)
    status = {(r.pipeline_id, r.entry_index): r.status for r in entries.collect()}
    assert status[(2, None)] == "invalid_mapping"
    routes = {(r.pipeline_id, r.entry_index): (r.source_path, r.table_name) for r in
              C.route_entries(entries, cfg).collect()}
    assert routes[(1, 0)] == ("/l/m1.xlsx", "cat.sch.Fees____")
    assert routes[(1, 1)] == ("/l/o'v.xlsx", "cat.sch._2024___Plan")
    files = {(r.pipeline_id, r.path) for r in C.source_files(cfg, entries).collect()}
    assert {(1, "/l/m1.xlsx"), (1, "/l/o'v.xlsx")} <= files
    dest = {r.pipeline_id: r.archive_path for r in
            C.archive_destinations(C.source_files(cfg, entries), cfg).filter(F.col("path") == "/l/o'v.xlsx").collect()}
    assert dest[1] == "/a/o'v.xlsx"


def _sheets(spark):
    rows = [("/w.xlsx", 0, "Sales", None), ("/w.xlsx", 1, "Sales EU", None), ("/w.xlsx", 2, "EU Costs", None),
            ("/bad.xlsx", None, None, "not a zip archive")]
    return spark.createDataFrame(rows, "path string, sheet_index int, sheet_name string, error string")


@pytest.mark.parametrize("pattern, status, sheet, tier, candidates", [
    ("Sales", "ok", "Sales", 1, ["Sales"]),
    ("sales", "ambiguous", None, 2, ["Sales", "Sales EU"]),
    ("eu", "ok", "EU Costs", 2, ["EU Costs"]),
    ("costs", "ok", "EU Costs", 3, ["EU Costs"]),
    ("s", "ambiguous", None, 2, ["Sales", "Sales EU"]),
    ("Sal*", "no_match", None, None, []),
])
def test_resolve_sheet_patterns(spark, pattern, status, sheet, tier, candidates):
    e = spark.createDataFrame([(1, 0, "/w.xlsx", pattern)], "pipeline_id long, entry_index int, source_path string, "
                                                            "pattern string")
    r = S.resolve_sheet_patterns(e, _sheets(spark)).first()
    assert (r.status, r.resolved_sheet, r.tier, r.candidates) == (status, sheet, tier, candidates)


def test_resolve_missing_and_unreadable(spark):
    e = spark.createDataFrame([(1, 0, "/none.xlsx", "x"), (1, 1, "/bad.xlsx", "x"), (1, 2, None, "x")],
                              "pipeline_id long, entry_index int, source_path string, pattern string")
    got = {r.entry_index: (r.status, r.candidates) for r in S.resolve_sheet_patterns(e, _sheets(spark)).collect()}
    assert got == {0: ("missing_file", None), 1: ("unreadable", None), 2: ("missing_file", None)}


def test_detect_data_sheets(spark):
    grid = spark.createDataFrame([
        ("/a", 0, "Cover", 0, ["Title"], None), ("/a", 1, "Data", 0, ["h"], None), ("/a", 1, "Data", 1, ["1"], None),
        ("/a", 1, "Data", 2, ["N/A"], None), ("/a", 2, "More", 0, ["h"], None), ("/a", 2, "More", 1, ["x"], None),
        ("/b", 0, "Only header", 0, ["h"], None), ("/c", None, None, None, None, "bad")],
        "path string, sheet_index int, sheet_name string, row_index long, cells array<string>, error string")
    got = {r.path: (r.sheet_name, r.data_rows, r.status) for r in S.detect_data_sheets(grid).collect()}
    assert got == {"/a": ("Data", 1, "ok"), "/b": (None, None, "no_data_sheet"), "/c": (None, None, "unreadable")}


def test_header_names():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(["a", None, "a", "b", "a"],)], "h array<string>")
    got = df.select(S.header_names(F.col("h"), F.lit(6))).first()[0]
    assert got == ["a", "Unnamed: 1", "a.1", "b", "a.2", "Unnamed: 5"]


def test_register_files_and_status(spark):
    ts = dt.datetime(2024, 3, 15, 12)
    ledger = spark.createDataFrame(
        [(1, 7, "it's.xlsx", "/old/it's.xlsx", dt.date(2024, 1, 1), True, "Success", dt.datetime(2024, 1, 1)),
         (2, 7, "keep.xlsx", "/old/keep.xlsx", dt.date(2024, 1, 1), True, "Failed", dt.datetime(2024, 1, 1))],
        "file_id long, etl_id long, file_name string, file_path string, file_date date, file_import boolean, "
        "file_status string, created_date timestamp_ntz")
    arrivals = spark.createDataFrame([("/new/it's.xlsx",), ("/a/same.xlsx",), ("/b/same.xlsx",), ("/b/same.xlsx",)],
                                     "path string")
    out = {r.file_id: r for r in C.register_files(ledger, arrivals, F.lit(ts), 42).collect()}
    assert out[1].file_status == "Deleted" and out[2].file_status == "Failed"
    assert [(out[i].file_path, out[i].file_status, out[i].etl_id) for i in (3, 4, 5)] == [
        ("/a/same.xlsx", "Deleted", 42), ("/b/same.xlsx", "Active", 42), ("/new/it's.xlsx", "Active", 42)]
    assert out[3].file_date == dt.date(2024, 3, 15)
    outcomes = spark.createDataFrame([(4, "Success"), (5, "Failed"), (99, "Success")], "file_id long, outcome string")
    led = C.register_files(ledger, arrivals, F.lit(ts), 42)
    fin = {r.file_id: r.file_status for r in C.set_file_status(led, outcomes).collect()}
    assert fin == {1: "Deleted", 2: "Failed", 3: "Deleted", 4: "Success", 5: "Failed"}
    with pytest.raises(ValueError):
        C.set_file_status(led, spark.createDataFrame([(4, "Success"), (4, "Failed")], "file_id long, outcome string"))


def test_added_landing_reports(spark):
    grid = spark.createDataFrame([("/a", 0, "S", 0, ["h"], None), ("/bad", None, None, None, None, "not a zip archive")],
                                 "path string, sheet_index int, sheet_name string, row_index long, cells array<string>, "
                                 "error string")
    listing = spark.createDataFrame([("/a", dt.datetime(2024, 1, 1), 10), ("/bad", dt.datetime(2024, 1, 2), 3)],
                                    "path string, modification_time timestamp_ntz, length long")
    errs = [tuple(r) for r in S.landing_scan_errors(grid, listing).collect()]
    assert errs == [("/bad", dt.datetime(2024, 1, 2), 3, "not a zip archive")]
    names = spark.createDataFrame([(1, 0, 0, "Site", "Site"), (1, 0, 1, "Units #", "Units"), (2, 0, 0, "site ", "site")],
                                  "pipeline_id long, entry_index int, position int, header string, column_name string")
    entries = spark.createDataFrame([(1, 0, "c.s.T"), (2, 0, "c.s.T")],
                                    "pipeline_id long, entry_index int, table_name string")
    got = {r.column_name.lower(): (r.entries_with_column, r.entries, r.drifting, r.spellings)
           for r in S.destination_column_drift(names, entries).collect()}
    assert got == {"site": (2, 2, False, ["Site", "site "]), "units": (1, 2, True, ["Units #"])}


def test_rows_are_numbered_in_order_over_several_tasks(spark):
    rows = spark.range(5_000).select(F.sha2(F.col("id").cast("string"), 256).alias("path")).repartition(7)
    got = C.number_in_order(rows, "path", "n").collect()
    assert [r.n for r in sorted(got, key=lambda r: r.path)] == list(range(1, 5_001))
    assert C.number_in_order(rows.limit(0), "path", "n").count() == 0
