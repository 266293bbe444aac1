"""Identifier rules, content hashes, flags and text rendering."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawloom.functions.flags import active_expr, deleted_expr
from rawloom.functions.hashing import hash_columns, row_hash_expr
from rawloom.functions.names import column_identifier, table_identifier, unique_names
from rawloom.functions.text import render_text, unify_missing


@pytest.mark.parametrize("raw, column, table", [
    ("Net Sales / Unit", "Net_Sales_Unit", "Net_Sales___Unit"),
    ("Año-Fiscal", "Ano_Fiscal", "Ano_Fiscal"),
    ("Margin (%)", "Margin", "Margin____"),
    ("2024 - Plan", "2024_Plan", "_2024___Plan"),
    ("Straße", "Strae", "Strae"),
    ("m²", "m2", "m2"),
    ("Unnamed: 3", "Unnamed_3", "Unnamed__3"),
    ("Amount.1", "Amount_1", "Amount_1"),
    ("%", "", "_"),
])
def test_identifier_rules(raw, column, table):
    assert column_identifier(raw) == column
    assert table_identifier(raw) == table


def test_table_name_takes_last_dotted_part_only_in_routing():
    assert column_identifier("db.sales.Fact") == "db_sales_Fact"


@pytest.mark.parametrize("names, expected", [
    (["a", "a", "a_1"], ["a", "a_1", "a_1_1"]),
    (["Id", "ID"], ["Id", "ID_1"]),
    (["x", "x", "x"], ["x", "x_1", "x_2"]),
    (["", "", "b"], [None, "_1", "b"]),
    (["a_b", "a_b"], ["a_b", "a_b_1"]),
])
def test_unique_names(names, expected):
    assert unique_names(names) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "A", "a_1", "A_1", "b", "", "a_2", "B_1"]), max_size=12))
def test_unique_names_are_unique_ignoring_case(names):
    out = [n for n in unique_names(names) if n is not None]
    assert len({n.lower() for n in out}) == len(out)
    assert len(unique_names(names)) == len(names)


# Digests of the content-hash rule: values joined by '||' in column-name order, NULL as 'NULL'.
HASHES = [
    ("1", "x", "47bbc1bc8150bb8459ddd9b2c34509c7f7149bd2c73118aeaed871490ca45859"),
    (None, "x", "91885a4a1fb1237d501a4f40ff52de4ba212f1753d972b55338216b38d2efa64"),
    ("NULL", "x", "91885a4a1fb1237d501a4f40ff52de4ba212f1753d972b55338216b38d2efa64"),
    ("nan", "x", "702afe105956f5bd07d0d847a0d8273c5c7fb79c84deff844104de2b0eba6e6b"),
    ("a||b", "c", "07a2e7eb00ca1a51adffb89162eef0c98e257a471fe0fb2247cd8a366bdffb97"),
    ("a", "b||c", "07a2e7eb00ca1a51adffb89162eef0c98e257a471fe0fb2247cd8a366bdffb97"),
]


def test_row_hash_digests(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in HASHES], "a string, b string")
    got = [r[0] for r in df.select(row_hash_expr(df.columns)).collect()]
    assert got == [h for _, _, h in HASHES]


def test_row_hash_ignores_column_order_and_lineage(spark):
    df = spark.createDataFrame([("1", "x", 7, 9, "true", "old")], "a string, b string, etl_id long, FILE_ID long, "
                                                                  "IS_DELETED string, row_hash string")
    swapped = df.select("b", "a", "row_hash")
    assert hash_columns(df.columns) == ["a", "b"]
    h1 = df.select(row_hash_expr(df.columns)).first()[0]
    h2 = swapped.select(row_hash_expr(swapped.columns)).first()[0]
    assert h1 == h2 == HASHES[0][2]


def test_flags(spark):
    df = spark.createDataFrame([("false",), ("FALSE",), ("False",), (" false",), (None,), ("true",), ("TRUE",),
                                ("yes",)], "f string")
    got = [(r[0], r[1]) for r in df.select(active_expr(F.col("f")), deleted_expr(F.col("f"))).collect()]
    assert got == [(True, False), (True, False), (True, False), (False, None), (False, None), (False, True),
                   (False, True), (False, None)]
    b = spark.createDataFrame([(False,), (True,), (None,)], "f boolean")
    assert [r[0] for r in b.select(active_expr(F.col("f"))).collect()] == [True, False, False]


def test_render_text(spark):
    rows = [(0.125, decimal.Decimal("1234.50"), dt.date(2024, 3, 1), 5, "x "),
            (0.0001, decimal.Decimal("-0.10"), None, -12, "NA"),
            (12.0, None, dt.date(1999, 12, 31), None, " NA"),
            (1e7, decimal.Decimal("0.00"), None, 0, ""),
            (1.5e-7, None, None, None, None),
            (-2.5e10, None, None, None, "nan"),
            (123456789.123, None, None, None, "N/A ")]
    df = spark.createDataFrame(rows, "d double, m decimal(18,2), t date, i long, s string")
    out = df.select(*[unify_missing(render_text(F.col(c), df.schema[c].dataType)).alias(c) for c in df.columns])
    got = [tuple(r) for r in out.collect()]
    assert got == [("0.125", "1234.50", "2024-03-01", "5", "x "),
                   ("0.0001", "-0.10", None, "-12", None),
                   ("12.0", None, "1999-12-31", None, " NA"),
                   ("10000000.0", "0.00", None, "0", None),
                   ("0.00000015", None, None, None, None),
                   ("-25000000000.0", None, None, None, None),
                   ("123456789.123", None, None, None, "N/A ")]
