"""Publishing raw tables to an external catalog and backfilling them from it.

Publishing copies each listed raw table's active rows to a target database, replacing the
target table (schema included) under the lower-cased name, with the load id reset to
-1. Tables go one after another in list order; an error stops the rest and leaves the
earlier targets replaced. Backfill appends every row of an external table to its raw
table as active text rows with load id -1 and no file; running it twice appends twice.

Both are single scans with narrow projections: no shuffle. Sources are read in place, and a
history table without its expired rows. An external table may come from any Spark catalog
(``spark.table``) or from a database (``rawloom.sources.tables.read_jdbc``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.functions.hashing import LINEAGE_COLUMNS
from rawloom.functions.text import unify_missing
from rawloom.operators import loads
from rawloom.operators.revisions import typed_rows
from rawloom.plans.landing import materialize
from rawloom.sources.tables import CatalogTables, fresh_tables, load_table


def publish(sources: dict[str, DataFrame], target: CatalogTables, etl_id: int = -1) -> list[str]:
    """Publish each source (name -> rows) in order; returns the names of the target tables."""
    for name, rows in sources.items():
        target.overwrite(name.lower(), loads.publish_rows(rows, etl_id))
    return [name.lower() for name in sources]


def backfill(external: dict[str, DataFrame], raw: CatalogTables, etl_id: int = -1) -> None:
    """Append each external table (raw table name -> rows) to its raw table, independently of the others."""
    for name, rows in external.items():
        raw.append(name, loads.as_text_rows(rows, raw.read(name).schema, etl_id))


def edited_rows(raw: DataFrame, external: DataFrame) -> DataFrame:
    """Rows of an external table whose typed business values no row of its raw table has, active or not.

    Missing-value tokens count as NULL on both sides, and NULL equals NULL. Raw rows with a value that
    doesn't convert match nothing. External rows with a NaN or an infinite number are left out.
    """
    types = {f.name: f.dataType.simpleString() for f in external.schema if f.name.lower() not in LINEAGE_COLUMNS}
    numbers = [F.col(f"`{c}`") for c, kind in types.items() if kind == "double"]
    finite = reduce(lambda a, b: a & b, [n.isNull() | (F.abs(n) < float("inf")) for n in numbers], F.lit(True))
    known = (typed_rows(raw, types).filter(F.size("failed_columns") == 0)
             .select(*[F.col(f"typed_{c}").alias(f"_known_{i}") for i, c in enumerate(types)]).distinct())
    own = [unify_missing(F.col(f"`{c}`")) if kind == "string" else F.col(f"`{c}`") for c, kind in types.items()]
    same = [value.eqNullSafe(F.col(f"_known_{i}")) for i, value in enumerate(own)]
    return external.filter(finite).join(known, reduce(lambda a, b: a & b, same), "left_anti")


def import_edits(external: DataFrame, raw: CatalogTables, name: str) -> DataFrame:
    """Append the :func:`edited_rows` of an external table to the raw table ``name`` and return them as appended.

    Other rows stay as they are, and a second import finds nothing new.
    """
    target = raw.read(name)
    edits = materialize(loads.as_text_rows(edited_rows(target, external), target.schema))
    raw.append(name, edits)
    return edits


def import_external_edits(spark: SparkSession, base_dir: str, raw_table: str = "bronze_perf",
                          external_table: str = "external_perf", raw: CatalogTables | None = None) -> DataFrame:
    """Bring the rows edited in ``external_table`` back to ``raw_table``, created from ``base_dir`` if ``raw`` lacks it."""
    raw = raw or fresh_tables(spark, "edits")
    if not raw.exists(raw_table):
        raw.overwrite(raw_table, load_table(spark, base_dir, raw_table))
    return import_edits(load_table(spark, base_dir, external_table), raw, raw_table)


def published_cells(target: CatalogTables, names: list[str]) -> DataFrame:
    """The rows of all named tables in one shape: table, lower-case business columns, their cells, load id."""

    def cells(name: str) -> DataFrame:
        rows = target.read(name)
        columns = sorted((c.lower(), c) for c in rows.columns if c.lower() not in LINEAGE_COLUMNS)
        return rows.select(F.lit(name).alias("target_table"), F.array(*[F.lit(c) for c, _ in columns]).alias("columns"),
                           F.array(*[F.col(f"`{c}`") for _, c in columns]).alias("cells"), "etl_id")

    nothing = target.spark.createDataFrame([], "target_table string, columns array<string>, cells array<string>, etl_id long")
    return reduce(DataFrame.unionByName, map(cells, names), nothing)


def publish_active_rows(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = ("bronze_perf",),
                        target: CatalogTables | None = None) -> DataFrame:
    """Publish the listed raw tables of ``base_dir`` and return the last target's rows."""
    target = target or fresh_tables(spark, "published")
    return target.read(publish({t: load_table(spark, base_dir, t) for t in tables}, target)[-1])


def backfill_from_external(spark: SparkSession, base_dir: str, raw_table: str = "bronze_perf",
                           external_table: str = "external_perf", raw: CatalogTables | None = None) -> DataFrame:
    """Backfill ``raw_table`` from ``external_table`` and return it; it is created from ``base_dir`` if ``raw`` lacks it."""
    raw = raw or fresh_tables(spark, "backfilled")
    if not raw.exists(raw_table):
        raw.overwrite(raw_table, load_table(spark, base_dir, raw_table))
    backfill({raw_table: load_table(spark, base_dir, external_table)}, raw)
    return raw.read(raw_table)
