"""Saving results as catalog tables: new states, tags, appends, and history that is left alone."""

from __future__ import annotations

from pyspark.sql import functions as F
from rawloom.sources.tables import create_if_absent, fresh_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_states_tags_and_appends(spark):
    tables = fresh_tables(spark, "states")
    df = spark.createDataFrame([("a", 1)], "x string, etl_id long")
    assert create_if_absent(tables, "db.T", df)
    assert not create_if_absent(tables, "DB.t", df)
    assert tables.tag("db.T") is None
    before = tables.read("db.T")
    tables.overwrite("db.T", before.union(df), tag="run-1")
    assert tables.tag("db.T") == "run-1"
    assert before.count() == 1  # a running plan goes on reading the old state
    tables.append("db.T", spark.createDataFrame([(3, "c")], "etl_id long, x string"))
    assert _rows(spark.table(tables.full_name("db.T"))) == [("a", 1), ("a", 1), ("c", 3)]
    tables.overwrite("db.T", spark.createDataFrame([(1.5,)], "other double"))
    assert _rows(tables.read("db.T")) == [(1.5,)]


def test_a_load_neither_reads_nor_writes_expired_rows(spark):
    tables = fresh_tables(spark, "history")
    schema = "x string, is_deleted boolean, row_hash string"
    tables.advance("t", spark.createDataFrame([("a", False, "h1"), ("b", True, "h2"), ("c", None, "h3")], schema), "load-1")
    current = tables.current("t")
    assert "PartitionFilters: [isnotnull(expired_in" in current._jdf.queryExecution().executedPlan().toString()
    old_files = {r[0] for r in tables.read("t").filter("is_deleted").select(F.input_file_name()).collect()}
    state = current.filter("x = 'a'").withColumn("is_deleted", F.lit(True)).unionByName(
        spark.createDataFrame([("d", False, "h4")], schema))
    out = tables.advance("t", state, "load-2")
    assert out.columns == ["x", "is_deleted", "row_hash"]
    assert [r.x for r in tables.current("t").collect()] == ["d"]
    assert {(r.x, r.is_deleted) for r in out.collect()} >= {("a", True), ("b", True), ("d", False)}
    assert old_files <= {r[0] for r in out.select(F.input_file_name()).collect()}
    assert tables.tag("t") == "load-2"


def test_history_outlives_repeated_tags_and_stops(spark, monkeypatch):
    tables = fresh_tables(spark, "repeats")
    schema = "x string, is_deleted boolean, row_hash string"

    def load(tag: str, expired: str | None, new: str) -> None:
        rows = [(expired, True, "h")] if expired else []
        tables.advance("t", spark.createDataFrame([*rows, (new, False, "h")], schema), tag)

    load("run-a", None, "1")
    load("run-a", "1", "2")
    load("run-b", "2", "3")
    load("run-a", "3", "4")
    assert _rows(tables.read("t").select("x", "is_deleted")) == [("1", True), ("2", True), ("3", True), ("4", False)]
    # A write that stops before its expired rows are in place is completed by the next one.
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "complete", lambda name: None)
        load("run-c", "4", "5")
    assert [r.x for r in tables.current("t").collect()] == ["5"]
    load("run-d", "5", "6")
    assert sorted(r.x for r in tables.read("t").collect()) == ["1", "2", "3", "4", "5", "6"]


def test_tables_of_other_tools_are_taken_over_as_they_are(spark):
    tables = fresh_tables(spark, "foreign")
    spark.sql(f"CREATE TABLE {tables.full_name('a.b')} (Region STRING, IS_DELETED STRING) USING orc COMMENT 'kept'")
    spark.sql(f"INSERT INTO {tables.full_name('a.b')} VALUES ('north', 'False')")
    assert tables.tag("a.b") is None and not tables.is_history("a.b")
    state = spark.createDataFrame([("north", True, 1), ("south", False, 2)], "region string, is_deleted boolean, etl_id long")
    tables.advance("a.b", state, "run-1")
    assert tables.read("a.b").dtypes == [("Region", "string"), ("IS_DELETED", "string"), ("etl_id", "bigint")]
    assert _rows(tables.read("a.b")) == [("north", "true", 1), ("south", "false", 2)] and tables.tag("a.b") == "run-1"
    about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {tables.full_name('a.b')}").collect()}
    assert about["Comment"] == "kept" and about["Provider"] == "orc"


def test_similar_names_are_different_tables(spark):
    tables = fresh_tables(spark, "names")
    names = ["fin-prod.s.t", "fin_prod.s.t", "fin_prod__s.t", "fin_prod.s__t", "fin prod.s.t"]
    assert len({tables.full_name(n) for n in names}) == len(names)
    assert tables.full_name("Fin_Prod.S.T") == tables.full_name("fin_prod.s.t")
