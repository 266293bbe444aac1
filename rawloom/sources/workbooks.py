"""Distributed scans of a landing area of workbooks.

Input is a DataFrame shaped like Spark's ``binaryFile`` source (``path``,
``modification_time``, ``length``, ``content``): either :func:`read_landing` over a
folder or a table of files. Files are decoded with ``mapInArrow`` by the tasks that read
them, which Spark packs by file size, so that no file bytes are shuffled; the output is the fixed-schema *grid*, so all sheet-level
logic afterwards is relational Spark work.

A workbook cannot be split, so one file is decoded by one task; scale comes from the
number of files. Rows leave each task in Arrow batches of bounded size while the file is parsed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.sources import xlsx

GRID_SCHEMA = "path string, sheet_index int, sheet_name string, row_index bigint, cells array<string>, error string"
SHEETS_SCHEMA = "path string, sheet_index int, sheet_name string, error string"

_GRID_ARROW = pa.schema([
    ("path", pa.string()), ("sheet_index", pa.int32()), ("sheet_name", pa.string()),
    ("row_index", pa.int64()), ("cells", pa.list_(pa.string())), ("error", pa.string()),
])
_SHEETS_ARROW = pa.schema([
    ("path", pa.string()), ("sheet_index", pa.int32()), ("sheet_name", pa.string()), ("error", pa.string()),
])
BATCH_ROWS = 4096


def read_landing(spark: SparkSession, folder: str, relative: bool = True) -> DataFrame:
    """List (and lazily read) every file under ``folder`` with the ``binaryFile`` source.

    Workbooks are told by their content, whatever their names; the scan reports other files.

    With ``relative`` the paths are rewritten from ``file:/.../folder/x/y.xlsx`` (or any
    other scheme) to ``/x/y.xlsx``, the form configuration tables use for the landing root.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))
    out = df.select(F.col("path"), F.col("modificationTime").alias("modification_time"), "length", "content")
    return relative_paths(out, folder) if relative else out


def relative_paths(df: DataFrame, folder: str) -> DataFrame:
    """Rewrite ``<scheme>:/.../folder/x/y.xlsx`` paths as ``/x/y.xlsx`` under the landing root."""
    root = folder.rstrip("/")
    if ":" in root.split("/")[0]:
        root = root.split(":", 1)[1]
    pattern = r"^([A-Za-z][A-Za-z0-9+.-]*:)?/*" + re.escape(root.lstrip("/"))
    return df.withColumn("path", F.regexp_replace(F.col("path"), pattern, ""))


def spread(files: DataFrame, per_core: int = 2) -> DataFrame:
    """Spread the files of a table over tasks by path.

    Meant for tables that hold many files in one row group, which a single task would decode;
    files of a folder need no such shuffle.

    Up to ``per_core`` tasks per core, but never more tasks than files: counting the
    paths reads no file bytes, and a small landing area on a large cluster then does not
    schedule thousands of empty tasks.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism * per_core
    n = max(1, min(cores, files.select("path").count()))
    return files.repartition(n, "path")


def _grid_batches(batches):
    buf = {k: [] for k in _GRID_ARROW.names}

    def flush():
        rb = pa.RecordBatch.from_pydict(buf, schema=_GRID_ARROW)
        for v in buf.values():
            v.clear()
        return rb

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = contents[i].as_py()
            try:
                rows = xlsx.stream_rows(data)
                error = None
            except xlsx.WorkbookError as exc:
                rows, error = [], str(exc) or "unreadable workbook"
            except Exception as exc:  # any other decoding failure marks the file unreadable
                rows, error = [], f"unreadable workbook: {type(exc).__name__}: {exc}"
            if error is not None:
                rows = [(None, None, None, None)]
            for sheet_index, sheet_name, row_index, cells in rows:
                buf["path"].append(path)
                buf["sheet_index"].append(sheet_index)
                buf["sheet_name"].append(sheet_name)
                buf["row_index"].append(row_index)
                buf["cells"].append(cells)
                buf["error"].append(error)
                if len(buf["path"]) >= BATCH_ROWS:
                    yield flush()
    if buf["path"]:
        yield flush()


def _sheet_batches(batches):
    for batch in batches:
        out = {k: [] for k in _SHEETS_ARROW.names}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            try:
                names = xlsx.sheet_names(contents[i].as_py())
                rows = [(j, n, None) for j, n in enumerate(names)]
            except xlsx.WorkbookError as exc:
                rows = [(None, None, str(exc) or "unreadable workbook")]
            except Exception as exc:  # any other failure marks the file unreadable
                rows = [(None, None, f"unreadable workbook: {type(exc).__name__}: {exc}")]
            for j, n, err in rows:
                out["path"].append(path)
                out["sheet_index"].append(j)
                out["sheet_name"].append(n)
                out["error"].append(err)
        yield pa.RecordBatch.from_pydict(out, schema=_SHEETS_ARROW)


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Decode every file into the grid: one row per sheet row, cells as text.

    Unreadable files give one row with only ``path`` and ``error``; empty sheets one
    row with NULL ``row_index`` and ``cells``.
    """
    return files.select("path", "content").mapInArrow(_grid_batches, GRID_SCHEMA)


def list_sheets(files: DataFrame) -> DataFrame:
    """Sheet catalogue (path, sheet_index, sheet_name, error) reading workbook indexes only."""
    return files.select("path", "content").mapInArrow(_sheet_batches, SHEETS_SCHEMA)
