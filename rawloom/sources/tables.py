"""Reading input tables, and saving results as tables of Spark's catalog.

``CatalogTables`` saves the tables of one database. Every new state is written to a folder of
its own first; then one change in the catalog points the table to it. A job that stops while
it writes leaves the table as it was, and running plans go on reading the old files.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.functions.flags import FLAG_NAME
from rawloom.session import work_dir

# Partition column of history tables: the write that expired a row, or CURRENT.
EXPIRED_IN = "expired_in"
CURRENT = "current"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, the layout of an exported table folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _identifier(name: str) -> str:
    """A catalog identifier for a name; qualified names that differ in more than case stay apart.

    A name without dots is the catalog's own name for a table.
    """
    lower = name.lower()
    if re.fullmatch(r"[a-z0-9_]+", lower):
        return lower
    plain = re.sub(r"[^a-z0-9_]", "_", lower.replace(".", "__"))
    exact = "__" not in lower and re.fullmatch(r"[a-z0-9_.]*", lower)
    return plain if exact else f"{plain}_{hashlib.sha256(lower.encode()).hexdigest()[:8]}"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTables:
    """Tables of one catalog database, addressed by any qualified name (``catalog.schema.table``).

    Names are case-insensitive; ``full_name`` tells the name that ``spark.table`` takes. Files go
    below ``root``, by default a folder in the session's shared work folder.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = _identifier(database)
        self.root = (root or f"{work_dir(spark)}/{self.database}").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_literal(self.root)}")

    def full_name(self, name: str) -> str:
        return f"{self.database}.{_identifier(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """The table's rows, without the column that says which load expired them."""
        return self.spark.table(self.full_name(name)).drop(EXPIRED_IN)

    def is_history(self, name: str) -> bool:
        """Whether the table keeps expired rows apart from its current state."""
        return self.exists(name) and EXPIRED_IN in self.spark.table(self.full_name(name)).columns

    def _details(self, name: str, part: str = "") -> dict[str, str]:
        """What the catalog says about a table or one of its partitions, apart from the columns."""
        rows = self.spark.sql(f"DESCRIBE EXTENDED {self.full_name(name)}{part}").collect()
        start = next(n for n, r in enumerate(rows) if r["col_name"].startswith("# Detailed"))
        return {r["col_name"]: r["data_type"] for r in reversed(rows[start:])}

    def _add_columns(self, name: str, df: DataFrame) -> None:
        """Add the columns of ``df`` that the table lacks, ignoring case."""
        known = {c.lower() for c in self.spark.table(self.full_name(name)).columns}
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known)
        if added:
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} ADD COLUMNS ({added})")

    def _folder(self, name: str) -> str:
        """The folder of the table's last state."""
        if not self.is_history(name):
            return self._details(name)["Location"].rstrip("/")
        return self._details(name, f" PARTITION ({EXPIRED_IN}='{CURRENT}')")["Location"].rstrip("/").rsplit("/", 1)[0]

    def tag(self, name: str) -> str | None:
        """The tag of the table's last state (e.g. the run that wrote it), kept in the name of its folder."""
        if not self.exists(name):
            return None
        return self._folder(name).rsplit("/", 1)[1].partition("~")[2] or None

    def _new_folder(self, name: str, tag: str | None) -> str:
        # Apart from the folders that the catalog gives to tables of its own, which go with them.
        return f"{self.root}/_states/{_identifier(name)}/{uuid.uuid4().hex[:12]}~{tag or ''}"

    def overwrite(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Save ``df`` as the table's new state, schema included, and return it re-read."""
        if self.exists(name) and not self.is_history(name) and self.read(name).dtypes == df.dtypes:
            return self.replace_rows(name, df, tag)
        table, folder = self.full_name(name), self._new_folder(name, tag)
        df.write.parquet(folder)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
        return self.read(name)

    def replace_rows(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the rows of a table, whoever made it, which keeps its format, columns and column types.

        Columns bind by name ignoring case; those that the table lacks are added at its end. The rows
        are written first, so a stop at any time leaves the table readable, with its old rows.
        """
        table, folder = self.full_name(name), self._new_folder(name, tag)
        if any(c.isPartition for c in self.spark.catalog.listColumns(table)):
            raise ValueError(f"{table} is partitioned; only tables without partitions can be taken over")
        self._add_columns(name, df)
        given = {c.lower(): F.col(f"`{c}`") for c in df.columns}
        columns = [given.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in self.spark.table(table).schema]
        df.select(*columns).write.format(self._details(name)["Provider"]).save(folder)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_literal(folder)}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the table, columns bound by name, creating it if absent."""
        if not self.exists(name):
            return self.overwrite(name, df)
        columns = self.spark.table(self.full_name(name)).columns
        rows = df.withColumn(EXPIRED_IN, F.lit(CURRENT)) if EXPIRED_IN in columns else df
        rows.select(*[f"`{c}`" for c in columns]).write.insertInto(self.full_name(name))
        return self.read(name)

    def current(self, name: str) -> DataFrame:
        """The rows that a next state depends on: of a history table, only the current ones are read."""
        rows = self.spark.table(self.full_name(name))
        return rows.filter(F.col(EXPIRED_IN) == CURRENT).drop(EXPIRED_IN) if EXPIRED_IN in rows.columns else rows

    def advance(self, name: str, state: DataFrame, tag: str) -> DataFrame:
        """Replace the :meth:`current` rows by ``state``, which marks some of them deleted.

        A new table becomes a history table: rows that earlier loads expired are neither read nor written
        again. Each write has a folder, which holds the current rows and, as a partition of their own,
        those that it expired. A table that exists without such partitions keeps its form.
        """
        table = self.full_name(name)
        if self.exists(name) and not self.is_history(name):
            return self.replace_rows(name, state, tag)
        folder = self._new_folder(name, tag)
        expired_in = F.when(F.col(FLAG_NAME), F.lit(folder.rsplit("/", 1)[1])).otherwise(F.lit(CURRENT))
        state.withColumn(EXPIRED_IN, expired_in).write.partitionBy(EXPIRED_IN).parquet(folder)
        if self.exists(name):
            self.complete(name)
            self._add_columns(name, state)
        else:
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
            self.spark.sql(f"CREATE TABLE {table} ({fields}, {EXPIRED_IN} STRING) USING parquet "
                           f"PARTITIONED BY ({EXPIRED_IN}) LOCATION {_literal(folder)}")
        self._point(name, folder, CURRENT)
        self.complete(name)
        return self.read(name)

    def start_history(self, name: str, state: DataFrame, tag: str) -> DataFrame:
        """Let a plain table that :meth:`overwrite` saved go on as a history table, which begins with ``state``.

        Later loads then neither read nor write its expired rows. Tables of other tools keep their form.
        """
        if not self._details(name)["Location"].rstrip("/").rsplit("/", 1)[0].endswith(f"/_states/{_identifier(name)}"):
            return self.overwrite(name, state, tag)
        built = f"{_identifier(name)}_{uuid.uuid4().hex[:12]}"
        self.advance(built, state, tag)
        self.spark.sql(f"DROP TABLE {self.full_name(name)}")
        self.spark.sql(f"ALTER TABLE {self.full_name(built)} RENAME TO {self.full_name(name)}")
        return self.read(name)

    def _point(self, name: str, folder: str, value: str) -> None:
        """Let a partition of the table be the one of the same value in ``folder``, which may have no rows."""
        context = self.spark.sparkContext
        part = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{EXPIRED_IN}={value}")
        part.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(part)
        spec, location = f"PARTITION ({EXPIRED_IN}={_literal(value)})", _literal(part.toString())
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} ADD IF NOT EXISTS {spec} LOCATION {location}")
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} {spec} SET LOCATION {location}")

    def complete(self, name: str) -> None:
        """Add the rows that the last write expired, if it stopped before that. Changes nothing otherwise."""
        if self.is_history(name):
            folder = self._folder(name)
            self._point(name, folder, folder.rsplit("/", 1)[1])


def fresh_tables(spark: SparkSession, label: str) -> CatalogTables:
    """A new, empty database for one run's tables."""
    return CatalogTables(spark, f"{label}_{uuid.uuid4().hex[:12]}")


def create_if_absent(tables: CatalogTables, name: str, df: DataFrame) -> bool:
    """Create ``name`` with ``df``'s schema and rows if it does not exist; True when created."""
    if tables.exists(name):
        return False
    tables.overwrite(name, df)
    return True


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A table of an external database through Spark's JDBC source, split into parallel range reads.

    With ``partition_column`` and bounds the read runs as ``num_partitions`` tasks, each
    fetching one range, instead of one connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
