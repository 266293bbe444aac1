"""Merging incoming batches into a raw history table as they arrive on a stream.

Each load id is one batch. Every micro-batch is split by load id, in ascending order,
and each id not applied yet is merged with keyless hash change capture into the stored
table, whose new state is written before the id is recorded in a journal table. A
restart after a stop therefore skips applied ids; an id whose state was written but not
journaled is merged again, which changes nothing because merging the same batch twice
is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawloom.operators import loads
from rawloom.sources.tables import CatalogTables


def journal_name(table: str) -> str:
    return f"{table}__applied_loads"


def applied_loads(store: CatalogTables, table: str) -> set:
    j = journal_name(table)
    if not store.exists(j):
        return set()
    return {r[0] for r in store.read(j).collect()}


def apply_batch(store: CatalogTables, table: str, batch: DataFrame) -> list:
    """Merge each not-yet-applied load id of ``batch`` into ``table``, ascending; returns the ids applied."""
    spark = batch.sparkSession
    ids = [r[0] for r in batch.select("etl_id").distinct().orderBy(F.col("etl_id").asc_nulls_first()).collect()]
    done = applied_loads(store, table)
    applied = []
    for e in ids:
        if e in done:
            continue
        tag = f"etl-{e}"
        if store.tag(table) != tag:
            rows = batch.filter(F.col("etl_id").isNull() if e is None else F.col("etl_id") == F.lit(e))
            state = loads.hash_merge(store.current(table), rows, "changed")
            # A plain table takes the columns of the merged state, whose delete flag is a boolean, and keeps
            # expired rows apart from then on, so that each load writes only the current ones.
            plain = store.exists(table) and not store.is_history(table)
            (store.start_history if plain else store.advance)(table, state, tag=tag)
        store.append(journal_name(table), spark.createDataFrame([(e,)], "etl_id long"))
        applied.append(e)
    return applied


def start_incoming_merge(spark: SparkSession, batches: str, store: CatalogTables, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Stream the Parquet files in the folder ``batches`` into ``table`` of ``store``.

    All files of a load must arrive together, as each load is a full snapshot.
    """
    stream = (spark.readStream.schema(spark.read.parquet(batches).schema).option("maxFileAge", "3650000d")
              .parquet(batches))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply_batch(store, table, batch)
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
