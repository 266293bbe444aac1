"""Property tests of the load strategies on generated small tables with repeats and NULLs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawloom.operators import loads

VALUES = st.sampled_from(["1", "2", "NULL", None, "x "])
FLAGS = st.sampled_from(["false", "FALSE", "true", None, "other"])
TARGET = st.lists(st.tuples(VALUES, VALUES, st.sampled_from([1, 2, None]), st.sampled_from([10, None]), FLAGS),
                  max_size=25)
BATCH = st.lists(st.tuples(VALUES, VALUES, st.sampled_from([7]), st.sampled_from([70, 71])), max_size=20)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, target, batch):
    t = spark.createDataFrame(target, "a string, b string, etl_id long, file_id long, IS_DELETED string")
    b = spark.createDataFrame(batch, "b string, a string, etl_id long, file_id long")
    return t, b


def _hash_counts(df):
    return Counter(r[0] for r in df.select(loads.hash_of_business_values(df.select("a", "b"))).collect())


@SETTINGS
@given(TARGET, BATCH)
def test_hash_merge_changed_laws(spark, target, batch):
    t, b = _frames(spark, target, batch)
    merged = loads.hash_merge(t, b, "changed").cache()
    assert merged.count() >= t.count()
    active = merged.filter(~F.col("is_deleted"))
    assert _hash_counts(active) == _hash_counts(b)
    again = loads.hash_merge(merged, b, "changed")
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in merged.collect())
    merged.unpersist()


@SETTINGS
@given(TARGET, BATCH)
def test_soft_delete_keeps_history_and_activates_only_the_batch(spark, target, batch):
    t, b = _frames(spark, target, batch)
    out = loads.soft_delete_reload(t, b)
    assert out.count() == t.count() + b.count()
    assert out.filter(~F.col("is_deleted")).count() == b.count()
    assert out.filter(F.col("is_deleted").isNull()).count() == t.filter(
        ~F.lower("IS_DELETED").isin("true", "false") | F.col("IS_DELETED").isNull()).count()
