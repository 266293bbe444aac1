"""States of earlier loads, edits brought back from an external copy, and exact text of doubles, on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import types as T

from rawloom.functions.text import render_text
from rawloom.plans import exchange, history
from rawloom.sources.tables import fresh_tables

RAW = ("Region string, Site_Code string, Period string, Product_Line string, Units string, Net_Revenue string, "
       "Fee_Rate string, Comment string, etl_id long, file_id long, IS_DELETED string, row_hash string")
EXTERNAL = ("region string, site_code string, period date, product_line string, units long, net_revenue decimal(18,2), "
            "fee_rate double, comment string, file_id long")


def _raw(comment, load, deleted, stored_hash="h"):
    return ("N", None, None, None, None, None, None, comment, load, 1, deleted, stored_hash)


def test_state_after_a_load_holds_rows_that_later_loads_expired(spark, tmp_path):
    rows = [_raw("kept since 1", 1, "false"), _raw("kept since 2", 2, "False"), _raw("new in 3", 3, "false"),
            _raw("gone in 3", 1, "true"), _raw("gone in 3", 2, "true"), _raw("gone in 2", 1, "true"),
            _raw("replaced", 1, "true", None), _raw("replaced", 2, "true", None), _raw("unknown", 2, None), _raw("no load", -1, "false")]
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/bronze_perf.parquet")

    def state(load):
        out = history.rebuild_state_after_load(spark, str(tmp_path), etl_id=load).collect()
        assert not any(r.is_deleted for r in out)
        return sorted((r.Comment, r.etl_id) for r in out)

    assert state(1) == [("gone in 2", 1), ("gone in 3", 1), ("kept since 1", 1), ("replaced", 1)]
    assert state(2) == [("gone in 3", 1), ("gone in 3", 2), ("kept since 1", 1), ("kept since 2", 2), ("replaced", 2)]
    assert state(3) == [("kept since 1", 1), ("kept since 2", 2), ("new in 3", 3)]


def test_only_edited_rows_come_back_and_only_once(spark, tmp_path):
    raw = [("N", "S1", "2024-03", "nan", "5.0", "1.50", "1e-1", "x", 1, 7, "true", None),
           ("N", "S1", "March", None, "5", "1.5", "0.1", "unreadable period", 1, 7, "false", None)]
    day = dt.date(2024, 3, 1)
    same = ("N", "S1", day, None, 5, Decimal("1.50"), 0.1, "x", 9)
    edit = ("N", "S1", day, "NULL", 6, Decimal("1.50"), 1.0e-9, "x", 9)
    odd = ("N", "S1", None, None, None, None, None, "unreadable period", None)
    endless = [("N", "S1", day, None, 5, Decimal("1.50"), float(x), "y", 9) for x in ("nan", "inf", "-inf")]
    spark.createDataFrame(raw, RAW).write.parquet(f"{tmp_path}/bronze_perf.parquet")
    spark.createDataFrame([same, edit, edit, odd, *endless], EXTERNAL).write.parquet(f"{tmp_path}/external_perf.parquet")
    tables = fresh_tables(spark, "edits")
    got = exchange.import_external_edits(spark, str(tmp_path), raw=tables).collect()
    want = ("N", "S1", "2024-03-01", "NULL", "6", "1.50", "0.000000001", "x", -1, None, "false", None)
    rest = ("N", "S1", None, None, None, None, None, "unreadable period", -1, None, "false", None)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [want, want, rest]))
    assert tables.read("bronze_perf").count() == 5
    assert exchange.import_external_edits(spark, str(tmp_path), raw=tables).count() == 0
    assert tables.read("bronze_perf").count() == 5


def test_doubles_of_all_sizes_have_the_shortest_text_that_reads_back(spark):
    source = random.Random(5)
    values = [source.uniform(1, 10) * 10.0 ** source.randint(-30, 30) * source.choice((1, -1)) for _ in range(20000)]
    values += [2e-9, 1e23, 1e16, 9007199254740993.0, 5e-324, 1.7976931348623157e308, 0.0, 12.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", render_text(df.x, T.DoubleType()).alias("text")).collect()

    def shortest(x: float) -> str:
        text = format(Decimal(repr(x)), "f")
        return text if "." in text else f"{text}.0"

    assert [r.text for r in got if r.text != shortest(r.x)] == []
