"""Load strategies on small built tables: semantics, laws and the skew-safe expansion."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rawloom.operators import loads

TARGET = "a string, B string, etl_id long, file_id long, IS_DELETED string, row_hash string"
BATCH = "b string, A string, etl_id long, file_id long"
BIZ = ["a", "B"]


def _target(spark, rows):
    return spark.createDataFrame(rows, TARGET)


def _batch(spark, rows):
    return spark.createDataFrame(rows, BATCH)


def _hash(spark, a, b):
    """Content hash of one row in the target's column names."""
    df = spark.createDataFrame([(a, b)], "a string, B string")
    return df.select(loads.hash_of_business_values(df)).first()[0]


def test_append_by_name_binds_by_name_and_rejects_unknown(spark):
    t = _target(spark, [("1", "x", 1, 10, "false", None)])
    b = _batch(spark, [("y", "2", 2, 20), ("y", "2", 2, 20)])
    out = loads.append_by_name(t, b)
    assert out.columns == t.columns
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", 1, 10, "false", None), ("2", "y", 2, 20, None, None),
                                                       ("2", "y", 2, 20, None, None)]
    with pytest.raises(ValueError):
        loads.append_by_name(t, b.withColumn("extra", F.lit(1)))


def test_truncate_reload_keeps_only_the_batch(spark):
    t = _target(spark, [("1", "x", 1, 10, "false", "h")])
    out = loads.truncate_reload(t, [_batch(spark, [("y", "2", 2, 20)]), _batch(spark, [("z", "3", 3, 30)])])
    assert sorted(tuple(r) for r in out.collect()) == [("2", "y", 2, 20, None, None), ("3", "z", 3, 30, None, None)]


def test_soft_delete_reload(spark):
    # flags in several spellings, a NULL flag and an unknown one
    t = _target(spark, [("1", "x", 1, 10, "false", None), ("2", "x", 1, 10, "TRUE", None),
                        ("3", "x", 1, 10, None, None), ("4", "x", 1, 10, "maybe", None), ("5", "x", 1, 10, "False", None)])
    out = loads.soft_delete_reload(t, _batch(spark, [("y", "9", 2, 20)]))
    got = {r.a: r.is_deleted for r in out.collect()}
    assert got == {"1": True, "2": True, "3": None, "4": None, "5": True, "9": False}


def test_expire_missing(spark):
    b = _batch(spark, [("x", "1", 2, 20)])
    h1 = _hash(spark, "1", "x")
    t = _target(spark, [("1", "x", 1, 10, "false", h1), ("1", "x", 1, 10, "true", h1), ("2", "x", 1, 10, "false", "zz"),
                        ("1", "x", 1, 10, None, h1), ("1", "x", 1, 10, "false", None)])
    out = loads.expire_missing(t, b)
    assert sorted((r.row_hash == h1, r.is_deleted) for r in out.collect()) == sorted(
        [(True, False), (True, True), (False, True), (True, True), (False, True)])


def _random_tables(spark, seed):
    rnd = random.Random(seed)
    vals = [("1", "x"), ("2", "y"), ("3", None), ("NULL", "z"), (None, "z")]
    flags = ["false", "FALSE", "true", None, "False"]
    target = [(a, b, rnd.choice([1, 2, None]), rnd.choice([10, None]), rnd.choice(flags), None)
              for a, b in (rnd.choice(vals) for _ in range(40))]
    batch = [(b, a, 5, rnd.choice([50, 51])) for a, b in (rnd.choice(vals) for _ in range(30))]
    return _target(spark, target), _batch(spark, batch)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hash_merge_changed_laws(spark, seed):
    t, b = _random_tables(spark, seed)
    merged = loads.hash_merge(t, b, "changed")
    assert merged.count() >= t.count()  # no row is ever removed
    batch_business = Counter(tuple(r) for r in b.select("A", "b").collect())
    # NULL and 'NULL' share a hash, so compare contents through the hash rule
    hashed = merged.filter(~F.col("is_deleted")).groupBy("row_hash").count().collect()
    renamed = b.select(F.col("A").alias("a"), F.col("b").alias("B"))
    bh = renamed.select(loads.hash_of_business_values(renamed).alias("h"))
    assert Counter({r[0]: r[1] for r in hashed}) == Counter({r[0]: r[1] for r in bh.groupBy("h").count().collect()})
    assert sum(batch_business.values()) == merged.filter(~F.col("is_deleted")).count()
    again = loads.hash_merge(merged, b, "changed")
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in merged.collect())


def test_hash_merge_keeps_oldest_copies_and_appends_the_rest(spark):
    b = _batch(spark, [("x", "1", 9, 90)] * 3)
    h = _hash(spark, "1", "x")
    t = _target(spark, [("1", "x", 2, 20, "false", h), ("1", "x", 1, 10, "false", h), ("1", "x", None, 5, "false", h),
                        ("1", "x", 3, 30, "false", h), ("1", "x", 0, 1, "true", h)])
    out = loads.hash_merge(t, b, "changed").collect()
    assert sorted((r.etl_id if r.etl_id is not None else -99, r.is_deleted) for r in out) == [
        (-99, False), (0, True), (1, False), (2, False), (3, True)]
    t2 = _target(spark, [("1", "x", 1, 10, "false", h)])
    out2 = loads.hash_merge(t2, b, "changed").collect()
    assert sorted((r.etl_id, r.is_deleted) for r in out2) == [(1, False), (9, False), (9, False)]


def test_hash_merge_append_all_adds_a_copy_per_reload(spark):
    t, b = _random_tables(spark, 7)
    once = loads.hash_merge(t, b, "all")
    twice = loads.hash_merge(once, b, "all")
    assert twice.filter(~F.col("is_deleted")).count() == once.filter(~F.col("is_deleted")).count() + b.count()
    assert twice.filter(F.col("is_deleted")).count() == once.filter(F.col("is_deleted")).count()


def test_hot_copies_expand_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(loads, "EXPAND_CHUNK", 4)
    b = _batch(spark, [("x", "1", 9, 90)] * 23 + [("y", "2", 9, 90)] * 3)
    t = loads.with_row_hash(_target(spark, [("1", "x", 1, 10, "false", None)] * 30))
    out = loads.hash_merge(t, b, "changed")
    got = Counter((r.a, r.etl_id, r.is_deleted) for r in out.collect())
    assert got == Counter({("1", 1, False): 23, ("1", 1, True): 7, ("2", 9, False): 3})


def test_target_without_flag_or_hash(spark):
    t = spark.createDataFrame([("1", "x", 1, 10), ("2", "y", 1, 10)], "a string, B string, etl_id long, file_id long")
    out = loads.hash_merge(t, _batch(spark, [("x", "1", 2, 20)]), "changed")
    assert out.columns == ["a", "B", "etl_id", "file_id", "is_deleted", "row_hash"]
    assert sorted((r.a, r.etl_id, r.is_deleted) for r in out.collect()) == [("1", 1, False), ("2", 1, True)]


def test_backfill_renders_text_and_replaces_lineage(spark):
    t = _target(spark, [("1", "x", 1, 10, "false", "h")])
    ext = spark.createDataFrame([(2.5, "z", 77)], "A double, b string, file_id long")
    out = loads.backfill(t, ext)
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", 1, 10, "false", "h"), ("2.5", "z", -1, None, "false",
                                                                                            None)]
    with pytest.raises(ValueError):
        loads.backfill(t, ext.withColumn("other", F.lit(1)))


def test_publish_rows_resets_load_id_last(spark):
    t = _target(spark, [("1", "x", 1, 10, "FALSE", "h"), ("2", "x", 1, 10, None, "h")])
    out = loads.publish_rows(t)
    assert out.columns == ["a", "B", "file_id", "IS_DELETED", "row_hash", "etl_id"]
    assert [tuple(r) for r in out.collect()] == [("1", "x", 10, "FALSE", "h", -1)]


def test_batch_column_operators(spark):
    from rawloom.operators import columns as K

    df = spark.createDataFrame([("1", None, "N/A", " ", "x"), ("2", None, "nan", None, "y")],
                               "`Net Sales / Unit` string, `Empty` string, `Tokens` string, ` ` string, `%` string")
    kept = K.drop_empty_columns(df)
    assert kept.columns == ["Net Sales / Unit", " ", "%"]
    assert K.drop_blank_headers(kept).columns == ["Net Sales / Unit", "%"]
    named = K.normalize_columns(K.drop_blank_headers(kept))
    assert named.columns == ["Net_Sales_Unit"]
    stamped = K.stamp_lineage(named, 7, 70)
    assert stamped.columns == ["Net_Sales_Unit", "etl_id", "file_id", "is_deleted"]
    with pytest.raises(ValueError):
        K.stamp_lineage(stamped, 1, 2)
    a = K.with_row_hash(spark.createDataFrame([(None, "x"), ("NULL", "x")], "a string, b string"), encoding="json")
    assert len({r.row_hash for r in a.collect()}) == 2
    d = K.with_row_hash(spark.createDataFrame([(None, "x"), ("NULL", "x")], "a string, b string"))
    assert len({r.row_hash for r in d.collect()}) == 1


def test_validity_periods_are_unbroken_runs_of_loads(spark, tmp_path):
    from collections import Counter

    from rawloom.plans import history

    held = {"a": [1, 2, 5, 9], "b": [1, 5], "c": [2, 9]}  # loads are 1, 2, 5 and 9
    rows = [(v, load, 7) for v, loads_ in held.items() for load in loads_ for _ in range(2)] + [("a", -1, None), ("a", None, None)]
    spark.createDataFrame(rows, "Site_Code string, etl_id long, file_id long").write.parquet(str(tmp_path / "bronze_perf.parquet"))
    got = Counter(tuple(r)[1:] for r in history.content_validity_periods(spark, str(tmp_path)).collect())
    assert got == Counter([(1, 9, None), (1, 1, 2), (5, 5, 9), (2, 2, 5), (9, 9, None)])


def test_hash_merge_sends_no_contents_to_the_driver(spark):
    t = _target(spark, [("1", "x", 1, 10, "false", _hash(spark, "1", "x"))])
    plan = loads.hash_merge(t, _batch(spark, [("x", "1", 9, 90)]), "changed")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(row_hash" in plan and "Broadcast" not in plan
