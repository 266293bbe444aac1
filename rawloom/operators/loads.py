"""Load strategies for raw history tables, each returning the table's next state.

All operators are lazy ``DataFrame -> DataFrame`` functions; saving the result is the
caller's choice (see ``rawloom.sources.tables.CatalogTables``). Rows carry no key, so
change capture works on content hashes and on multisets of equal rows.

Scale notes. Keyless tables can hold huge groups of identical rows (reloads appending
unchanged snapshots again). Operators that must pair equal rows by occurrence first
collapse exact copies into (row, count) with a map-side-combined aggregation, do their
per-hash bookkeeping on those distinct rows (a hash then has only as many rows as it
has lineage variants), and expand counts back to rows at the end, spreading very large
counts over many tasks. No step ever holds all copies of one content in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawloom.functions.flags import active_expr, deleted_expr, find_column, flag_column
from rawloom.functions.hashing import LINEAGE_COLUMNS, hash_columns, row_hash_expr
from rawloom.functions.text import render_text

FLAG = "is_deleted"
HASH = "row_hash"

# Rows per task when a single (row, count) pair expands to many copies.
EXPAND_CHUNK = 1 << 15


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# --------------------------------------------------------------------------- schemas


def conform(batch: DataFrame, target_schema: T.StructType, fill: dict[str, Column] | None = None) -> DataFrame:
    """Project a batch onto a target schema, binding columns by name ignoring case.

    Target columns the batch lacks are NULL (or ``fill[name]``); values are cast to the
    target's types. A batch column unknown to the target raises ``ValueError`` before
    any job runs.
    """
    fill = {k.lower(): v for k, v in (fill or {}).items()}
    by_lower = {c.lower(): c for c in batch.columns}
    target_lower = {f.name.lower() for f in target_schema.fields}
    unknown = [c for c in batch.columns if c.lower() not in target_lower and c.lower() not in fill]
    if unknown:
        raise ValueError(f"batch columns unknown to the target: {unknown}")
    cols = []
    for f in target_schema.fields:
        key = f.name.lower()
        if key in fill:
            expr = fill[key]
        elif key in by_lower:
            src = by_lower[key]
            expr = _q(src)
            if batch.schema[src].dataType != f.dataType:
                expr = expr.cast(f.dataType)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Union several batches by column name ignoring case; the first batch's spelling wins."""
    if not batches:
        raise ValueError("no batches")
    first = batches[0]
    out = first
    for b in batches[1:]:
        by_lower = {c.lower(): c for c in b.columns}
        extra = [c for c in b.columns if c.lower() not in {x.lower() for x in out.columns}]
        for c in extra:
            out = out.withColumn(c, F.lit(None).cast(b.schema[c].dataType))
        sel = [(_q(by_lower[c.lower()]) if c.lower() in by_lower else F.lit(None)).alias(c) for c in out.columns]
        out = out.unionByName(b.select(*sel), allowMissingColumns=True)
    return out


def with_bool_flag(target: DataFrame) -> DataFrame:
    """Replace the text or boolean delete flag by boolean ``is_deleted`` in the same place.

    'false'/'true' in any case become false/true, anything else NULL. A table with no
    flag gets ``is_deleted = false`` (all rows active) before ``row_hash`` or at the end.
    """
    f = flag_column(target)
    if f is None:
        cols = [_q(c) for c in target.columns]
        h = find_column(target, HASH)
        flag = F.lit(False).alias(FLAG)
        if h is not None:
            i = target.columns.index(h)
            cols.insert(i, flag)
        else:
            cols.append(flag)
        return target.select(*cols)
    return target.select(*[(deleted_expr(_q(c)).alias(FLAG) if c == f else _q(c)) for c in target.columns])


# --------------------------------------------------------------------------- hashes


def with_row_hash(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(Re)compute ``row_hash`` over the business columns; the column is added at the end if absent."""
    expr = row_hash_expr(columns if columns is not None else df.columns).alias(HASH)
    h = find_column(df, HASH)
    if h is None:
        return df.select(*[_q(c) for c in df.columns], expr)
    return df.select(*[(expr.alias(h) if c == h else _q(c)) for c in df.columns])


def retrofit_row_hash(df: DataFrame) -> DataFrame:
    """Fill missing ``row_hash`` values (all rows if the column is absent); stored ones are kept."""
    h = find_column(df, HASH)
    computed = row_hash_expr(df.columns)
    if h is None:
        return df.select(*[_q(c) for c in df.columns], computed.alias(HASH))
    return df.select(*[(F.coalesce(_q(c), computed).alias(c) if c == h else _q(c)) for c in df.columns])


# --------------------------------------------------------------------------- simple strategies


def active_rows(df: DataFrame) -> DataFrame:
    """Rows whose flag is 'false' in any case (boolean false); tables with no flag are all active."""
    f = flag_column(df)
    if f is None:
        return df
    return df.filter(active_expr(_q(f)))


def append_by_name(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows, then batch rows bound by name ignoring case; duplicates kept."""
    return target.unionByName(conform(batch, target.schema))


def truncate_reload(target: DataFrame, batches: DataFrame | list[DataFrame]) -> DataFrame:
    """Exactly the run's batches, in the target's schema; no earlier row survives."""
    batch = union_batches(batches) if isinstance(batches, list) else batches
    return conform(batch, target.schema)


def soft_delete_reload(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Flag every active row deleted, keep all history, append the batch as active.

    Narrow: no shuffle at all, the target is rewritten row by row and the batch appended.
    """
    t = with_bool_flag(target)
    t = t.withColumn(FLAG, F.when(F.col(FLAG).isNotNull(), F.lit(True)))
    fill = {FLAG: F.lit(False)}
    if find_column(t, HASH) is not None:
        fill[HASH] = F.lit(None).cast("string")
    return t.unionByName(conform(batch, t.schema, fill))


def _batch_rows(target_state: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch conformed to a boolean-flag target: active, hashed over the business columns."""
    fill = {FLAG: F.lit(False), HASH: F.lit(None).cast("string")}
    b = conform(batch, target_state.schema, fill)
    return b.withColumn(HASH, row_hash_expr(b.columns))


def _hit_hashes(batch_rows: DataFrame) -> DataFrame:
    return batch_rows.select(HASH).distinct().withColumn("_hit", F.lit(True))


def expire_missing(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Flag deleted every row that is not active or whose stored hash is not in the batch.

    Only active rows with a hash are joined with the batch's distinct hashes (adaptive
    execution broadcasts them when small and splits skewed hash partitions otherwise). All
    other rows end deleted whatever the batch holds, so they pass by the join.
    """
    t = with_bool_flag(target)
    if find_column(t, HASH) is None:
        t = t.withColumn(HASH, F.lit(None).cast("string"))
    hits = _hit_hashes(_batch_rows(t, batch))
    open_rows = F.coalesce(F.col(FLAG) == F.lit(False), F.lit(False)) & F.col(HASH).isNotNull()
    j = t.filter(open_rows).join(hits, on=HASH, how="left")
    judged = j.select(*[F.col("_hit").isNull().alias(FLAG) if c == FLAG else _q(c) for c in t.columns])
    return judged.unionByName(t.filter(~open_rows).withColumn(FLAG, F.lit(True)))


# --------------------------------------------------------------------------- occurrence bookkeeping


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Emit every row ``count_col`` times (rows with a count below 1 vanish).

    Counts up to ``EXPAND_CHUNK`` expand in place. Larger ones are first cut into chunks
    that are spread over tasks by a shuffle, so one huge count never lands in one task;
    the two branches share the upstream exchanges, so nothing is computed twice.
    """
    n = F.col(count_col)
    base_cols = [c for c in df.columns if c != count_col]
    small = (df.filter((n >= 1) & (n <= EXPAND_CHUNK))
             .withColumn("_rep", F.explode(F.sequence(F.lit(1), n.cast("int")))))
    chunks = (df.filter(n > EXPAND_CHUNK)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / EXPAND_CHUNK).cast("long")))))
    spread = chunks.repartition(F.xxhash64(*[_q(c) for c in base_cols], F.col("_chunk")))
    big = spread.withColumn(
        "_rep", F.explode(F.sequence(F.lit(1), F.least(F.lit(EXPAND_CHUNK).cast("long"), n - F.col("_chunk") * EXPAND_CHUNK).cast("int"))))
    return small.select(*[_q(c) for c in base_cols]).unionByName(big.select(*[_q(c) for c in base_cols]))


def _occurrence_window(cols: list[str]) -> Window:
    """Per content hash, active rows, then new ones, by (etl_id, file_id) NULLs first, then by value for determinism."""
    order = [F.col("_new"), F.col("etl_id").asc_nulls_first(), F.col("file_id").asc_nulls_first()]
    order += [_q(c).asc_nulls_first() for c in cols if c not in ("etl_id", "file_id", HASH)]
    return Window.partitionBy(HASH).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def hash_merge(target: DataFrame, batch: DataFrame, append: str = "changed") -> DataFrame:
    """Keyless change capture by content hash.

    ``append="changed"``: for a hash with ``a`` active rows and ``b`` batch rows, the
    ``min(a, b)`` oldest active rows by (etl_id, file_id) stay active, the others expire,
    and only the batch rows beyond the first ``a`` are appended; afterwards the active rows
    equal the batch as a multiset, and merging the same batch again changes nothing.

    ``append="all"``: expire rows whose hash left the batch, then append the whole batch,
    so each reload adds another active copy of unchanged rows.

    Inactive rows end deleted and never revive; no row is removed.
    """
    if append not in ("changed", "all"):
        raise ValueError("append must be 'changed' or 'all'")
    t = with_bool_flag(retrofit_row_hash(target))
    b = _batch_rows(t, batch)
    cols = t.columns
    if append == "all":
        return expire_missing(t, batch).unionByName(b)

    is_active = F.col(FLAG) == F.lit(False)
    inactive = t.filter(~F.coalesce(is_active, F.lit(False))).withColumn(FLAG, F.lit(True))

    # Collapse exact copies; the map-side combine makes hot contents cheap. Active and batch rows then meet
    # in one shuffle by hash, where a window sees the totals of both, so nothing is joined or broadcast.
    sides = t.filter(is_active).withColumn("_new", F.lit(False)).unionByName(b.withColumn("_new", F.lit(True)))
    counted = sides.groupBy("_new", *[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    content = Window.partitionBy(HASH)
    n, new, before = F.col("_n"), F.col("_new"), F.col("_cum") - F.col("_n")
    judged = (counted.withColumn("_cum", F.sum("_n").over(_occurrence_window(cols)))
              .withColumns({"_a": F.sum(F.when(~new, n).otherwise(0)).over(content),
                            "_b": F.sum(F.when(new, n).otherwise(0)).over(content)})
              .withColumn("_open", F.greatest(F.lit(0), F.least(n, F.when(new, F.col("_cum") - 2 * F.col("_a"))
                                                                .otherwise(F.col("_b") - before)))))
    rows = judged.select(*[_q(c) for c in cols if c != FLAG],
                         F.inline(F.array(
                             F.struct(F.lit(False).alias(FLAG), F.col("_open").alias("_cnt")),
                             F.struct(F.lit(True).alias(FLAG), F.when(new, F.lit(0)).otherwise(n - F.col("_open")).alias("_cnt")))))
    return inactive.select(*[_q(c) for c in cols]).unionByName(expand_counts(rows, "_cnt").select(*[_q(c) for c in cols]))


# --------------------------------------------------------------------------- exchange with an external catalog


def reset_etl_id(df: DataFrame, value: int = -1) -> DataFrame:
    """Drop ``etl_id`` if present and add the sentinel as the last column (bigint)."""
    e = find_column(df, "etl_id")
    out = df.drop(e) if e else df
    return out.withColumn("etl_id", F.lit(value).cast("bigint"))


def publish_rows(source: DataFrame, etl_id: int = -1) -> DataFrame:
    """What publishing writes: the active rows with the load id reset to the sentinel."""
    return reset_etl_id(active_rows(source), etl_id)


def as_text_rows(external: DataFrame, target_schema: T.StructType, etl_id: int = -1) -> DataFrame:
    """External rows as raw-table rows: text values, sentinel load id, no file, active, no hash.

    External columns bind to target columns by name ignoring case; external lineage
    columns are dropped; an external column unknown to the target raises ``ValueError``.
    """
    ext_cols = [c for c in external.columns if c.lower() not in LINEAGE_COLUMNS]
    rendered = external.select(*[render_text(_q(c), external.schema[c].dataType).alias(c) for c in ext_cols])
    flag = next((f for f in target_schema.fields if f.name.lower() == FLAG), None)
    fill: dict[str, Column] = {
        "etl_id": F.lit(etl_id).cast("bigint"),
        "file_id": F.lit(None).cast("bigint"),
        HASH: F.lit(None).cast("string"),
    }
    if flag is not None:
        fill[FLAG] = F.lit(False) if isinstance(flag.dataType, T.BooleanType) else F.lit("false")
    return conform(rendered, target_schema, fill)


def backfill(target: DataFrame, external: DataFrame, etl_id: int = -1) -> DataFrame:
    """Target rows unchanged, then every external row as an active text row (a plain append)."""
    return target.unionByName(as_text_rows(external, target.schema, etl_id))


def hash_of_business_values(df: DataFrame) -> Column:
    """Content hash recomputed from a raw table's business values (stored hashes ignored)."""
    return row_hash_expr(hash_columns(df.columns))
