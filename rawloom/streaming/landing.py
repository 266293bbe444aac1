"""Decoding workbooks as they land, with Structured Streaming.

The landing folder is read with the ``binaryFile`` streaming source, oldest files
first; each micro-batch is decoded on the executors (the same ``mapInArrow`` scan as the
batch job) and appended to a grid table. A micro-batch is bounded by the bytes of its files, so
that many small workbooks share its fixed costs. The stream's checkpoint records every file
already taken, so a restart after a stop resumes at the next file without losing or
repeating any. ``maxFileAge`` is lifted so that late files (older than files already
seen) are still picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawloom.sources import workbooks as W

# Files of a micro-batch; a stop repeats at most the work of one.
BYTES_PER_BATCH = 1 << 30


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving files of ``folder`` as a stream of (path, modification_time, length, content).

    A micro-batch takes ``BYTES_PER_BATCH`` of files, or ``files_per_batch`` files if given.
    """
    limit = {"maxBytesPerTrigger": BYTES_PER_BATCH} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    schema = "path string, modificationTime timestamp, length long, content binary"
    df = (spark.readStream.format("binaryFile").schema(schema)
          .option("recursiveFileLookup", "true")
          .options(**limit)
          .option("maxFileAge", "3650000d")
          .load(folder))
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def start_landing_scan(spark: SparkSession, folder: str, sink_folder: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream: each micro-batch of new files is decoded into ``sink_folder/batch_id=<id>``.

    Writing a batch replaces only its own folder, so a batch replayed after a stop
    (its commit never reached the checkpoint) is written exactly once in the end.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        grid = W.scan_workbooks(W.relative_paths(batch, folder))
        grid.write.mode("overwrite").parquet(f"{sink_folder.rstrip('/')}/batch_id={batch_id}")

    stream = landing_stream(spark, folder, files_per_batch)
    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_landing_grid(spark: SparkSession, sink_folder: str) -> DataFrame:
    """The grid decoded so far by the stream (all batches)."""
    return spark.read.schema(W.GRID_SCHEMA + ", batch_id long").parquet(sink_folder).drop("batch_id")
