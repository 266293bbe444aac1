"""Typed rows, repaired reloads, restated figures and clean sheet records on small built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rawloom.functions import parse
from rawloom.operators import revisions, sheets
from rawloom.plans import history, landing
from rawloom.sources.tables import fresh_tables

RAW = ("Region string, Site_Code string, Period string, Product_Line string, Units string, Net_Revenue string, "
       "Fee_Rate string, Comment string, etl_id long, file_id long, IS_DELETED string, row_hash string")


@pytest.mark.parametrize("read, values", [
    (parse.parse_long, {" 125 ": 125, "125.0": 125, "-1.5e1": -15, "+7": 7, "1.5": None, "9223372036854775807": 2**63 - 1,
                        "9223372036854775808": None, "-9223372036854775808": -2**63, "0e99999999999": 0, "1e99999999999": None,
                        "1.00000000000000000000000000000000000000000001": None, "٣": None, "1 2": None, "12\n": None, "": None}),
    (lambda c: parse.parse_decimal(c, 18, 2), {"1234.5": Decimal("1234.50"), "1234.505": None, "1234.500": Decimal("1234.50"),
                                               "12345e-2": Decimal("123.45"), "9999999999999999.99": Decimal("9999999999999999.99"),
                                               "10000000000000000": None, ".5": None, "5.": None, "1,5": None}),
    (parse.parse_double, {"0.1": 0.1, "1e400": None, "nan": None, "1d": None, "-2.5E-3": -0.0025, "Infinity": None}),
    (parse.parse_date, {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-03": dt.date(2024, 3, 1),
                        " 2024-03-01 00:00:00": dt.date(2024, 3, 1), "2024-03-01 10:00:00": None, "2024-13": None, "2024-3-1": None}),
])
def test_text_is_read_exactly_or_not_at_all(spark, read, values):
    rows = spark.createDataFrame([(v,) for v in values], "text string").select("text", read(F.col("text"))).collect()
    assert {r[0]: r[1] for r in rows} == values


def test_rows_that_do_not_convert_go_to_quarantine(spark, tmp_path):
    good = ("N", "S1", "2024-03", "nan", "5", "1.5", "0.1", " NA", 1, 7, "False", None)
    bad = ("N", "S1", "March", "P", "5.5", "1.5", "0.1", None, 1, 7, "false", None)
    gone = ("N", "S1", "March", "P", "5.5", "1.5", "0.1", None, 1, 7, "true", None)
    spark.createDataFrame([good, good, bad, gone], RAW).write.parquet(f"{tmp_path}/bronze_perf.parquet")
    tables = fresh_tables(spark, "typed")
    out = history.typed_active_rows(spark, str(tmp_path), tables=tables).collect()
    assert [tuple(r) for r in out] == [("N", "S1", dt.date(2024, 3, 1), None, 5, Decimal("1.50"), 0.1, " NA", 7)] * 2
    assert [r.failed_columns for r in tables.read("bronze_perf_quarantine").collect()] == [["period", "units"]]


def test_repairing_twice_changes_nothing_more(spark):
    rows = [("N", None, None, None, None, None, None, c, e, 1, f, None) for c, e, f in [
        ("a", None, "false"), ("a", -1, "FALSE"), ("a", 3, "false"), ("a", 3, "false"), ("a", 9, "true"), ("b", None, "false"),
        ("b", 4, None)]]
    once = revisions.keep_latest_active(spark.createDataFrame(rows, RAW))
    got = Counter((r.Comment, r.etl_id, r.is_deleted) for r in once.collect())
    assert got == Counter([("a", None, True), ("a", -1, True), ("a", 3, False), ("a", 3, False), ("a", 9, True),
                           ("b", None, False), ("b", 4, None)])
    assert Counter(map(tuple, revisions.keep_latest_active(once).collect())) == Counter(map(tuple, once.collect()))


def test_restated_revenue_lists_changed_and_dropped_figures(spark, tmp_path):
    def row(load, site, period, revenue):
        return ("N", site, period, "P", "x", revenue, None, None, load, 1, "true", None)

    spark.createDataFrame([
        row(1, "A", "2024-03-05", "1.10"), row(1, "A", "2024-03", "2"), row(1, "B", "2024-03", "5"), row(1, "C", "2024-03", "6"),
        row(4, "A", "2024-03", "3.1"), row(4, "B", "2024-03", "7"), row(4, "D", "2024-03", "1"), row(-1, "B", "2024-03", "9"),
        row(9, "A", "2024-03", "nan"), row(9, "B", "2024-03", "7"), row(9, "D", "2024-03", "1"), row(9, "C", "2024-03", "8"),
    ], RAW).write.parquet(f"{tmp_path}/bronze_perf.parquet")
    got = {tuple(r) for r in history.restated_site_revenue(spark, str(tmp_path)).collect()}
    march, d = dt.date(2024, 3, 1), Decimal
    assert got == {(4, 1, "B", march, d("7.00"), d("5.00")), (4, 1, "C", march, None, d("6.00")), (9, 4, "A", march, None, d("3.10"))}


def test_footer_rows_go_but_the_header_stays(spark):
    rows = spark.createDataFrame([(1, e, r, [str(r)]) for e in (0, 1, 2) for r in range(2, 6)],
                                 "pipeline_id long, entry_index int, row_index long, cells array<string>")
    entries = spark.createDataFrame([(1, 0, None), (1, 1, 2), (1, 2, 99)],
                                    "pipeline_id long, entry_index int, footer_rows_to_skip int")
    left = {(r.entry_index, r.row_index) for r in sheets.without_footer(rows, entries).collect()}
    assert left == {(0, 2), (0, 3), (0, 4), (0, 5), (1, 2), (1, 3), (2, 2)}
