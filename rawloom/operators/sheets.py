"""Sheet selection and cleaning over the workbook grid.

The grid (``path, sheet_index, sheet_name, row_index, cells, error``) makes every sheet
operation relational: choosing sheets is a join of mapping entries with the sheet
catalogue, header promotion is a filter plus a per-entry aggregate joined back, and
column cleaning is an aggregate over (entry, position). Per-entry state is bounded by
one sheet's size (a spreadsheet has at most 1,048,576 rows and 16,384 columns), and
per-entry metadata is joined back to the grid, never collected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawloom.functions.hashing import HASH_SEPARATOR, LINEAGE_COLUMNS, NULL_TEXT
from rawloom.functions.names import column_identifier, unique_names
from rawloom.functions.text import MISSING_TOKENS, is_missing, unify_missing

ENTRY = ["pipeline_id", "entry_index"]
_WS_ONLY = r"(?U)^\s+$"
_EDGE_WS = r"(?U)^\s+|\s+$"


def _not_missing_cell(x: Column) -> Column:
    return ~is_missing(x)


# --------------------------------------------------------------------------- choosing sheets


def resolve_sheet_patterns(entries: DataFrame, sheets: DataFrame) -> DataFrame:
    """Match each entry's pattern to a sheet: exact (case-sensitive), then prefix, then substring.

    ``entries``: pipeline_id, entry_index, source_path, pattern. ``sheets``: the sheet
    catalogue (path, sheet_index, sheet_name, error) of the landing area. The first tier
    with any match decides; several matches there are 'ambiguous'. Missing and
    unreadable files are reported as such.
    """
    files = sheets.groupBy("path").agg(F.max(F.col("error").isNotNull()).alias("_bad"))
    named = sheets.filter(F.col("error").isNull()).select("path", "sheet_index", "sheet_name")
    e = entries.join(files, entries.source_path == files.path, "left").drop("path")
    j = e.join(named, e.source_path == named.path, "left")
    pat = F.col("pattern")
    name = F.col("sheet_name")
    tier = (F.when(name == pat, F.lit(1))
            .when(F.lower(name).startswith(F.lower(pat)), F.lit(2))
            .when(F.lower(name).contains(F.lower(pat)), F.lit(3)))
    g = (j.withColumn("_tier", tier)
         .groupBy(*ENTRY, "source_path", "pattern", "_bad")
         .agg(F.min("_tier").alias("tier"),
              F.collect_list(F.when(F.col("_tier").isNotNull(),
                                    F.struct(F.col("_tier").alias("t"), F.col("sheet_index").alias("i"),
                                             F.col("sheet_name").alias("n")))).alias("_m")))
    cands = F.transform(F.array_sort(F.filter("_m", lambda x: x["t"] == F.col("tier"))), lambda x: x["n"])
    status = (F.when(F.col("source_path").isNull() | F.col("_bad").isNull(), F.lit("missing_file"))
              .when(F.col("_bad"), F.lit("unreadable"))
              .when(F.col("tier").isNull(), F.lit("no_match"))
              .when(F.size(cands) == 1, F.lit("ok"))
              .otherwise(F.lit("ambiguous")))
    out = g.select(*ENTRY, "source_path", "pattern", status.alias("status"), "tier", cands.alias("candidates"))
    ok_file = ~F.col("status").isin("missing_file", "unreadable")
    return out.select(
        *ENTRY, "source_path", "pattern",
        F.when(F.col("status") == "ok", F.col("candidates")[0]).alias("resolved_sheet"),
        F.when(ok_file & (F.col("status") != "no_match"), F.col("tier")).cast("int").alias("tier"),
        "status",
        F.when(ok_file, F.coalesce(F.col("candidates"), F.array().cast("array<string>"))).alias("candidates"))


def detect_data_sheets(grid: DataFrame) -> DataFrame:
    """Per file, the sheet with the most data rows below row 0 (ties to the earlier sheet).

    A sheet is a candidate if it has any row after row 0; data rows hold at least one
    non-missing cell. Files without a candidate are 'no_data_sheet'; unreadable files
    'unreadable'. One partial aggregation per sheet, then one per file.
    """
    per_sheet = (grid.filter(F.col("error").isNull() & F.col("sheet_index").isNotNull())
                 .groupBy("path", "sheet_index", "sheet_name")
                 .agg(F.max("row_index").alias("_last"),
                      F.count_if((F.col("row_index") >= 1) & F.exists("cells", _not_missing_cell)).alias("data_rows")))
    cand = per_sheet.filter(F.col("_last") >= 1)
    best = cand.groupBy("path").agg(
        F.max_by(F.struct("sheet_index", "sheet_name", "data_rows"),
                 F.struct(F.col("data_rows"), -F.col("sheet_index"))).alias("b"))
    files = grid.groupBy("path").agg(F.max(F.col("error").isNotNull()).alias("_bad"))
    j = files.join(best, "path", "left")
    status = (F.when(F.col("_bad"), F.lit("unreadable"))
              .when(F.col("b").isNull(), F.lit("no_data_sheet")).otherwise(F.lit("ok")))
    return j.select("path", F.col("b.sheet_index").alias("sheet_index"), F.col("b.sheet_name").alias("sheet_name"),
                    F.col("b.data_rows").cast("bigint").alias("data_rows"), status.alias("status"))


def select_entry_sheets(routed: DataFrame, resolved: DataFrame, detected: DataFrame, landing: DataFrame) -> DataFrame:
    """The sheet every entry reads: by its pattern when it has one, else by detection.

    ``routed``: valid entries with ``sheet_name`` pattern and ``source_path``.
    Output keeps ``sheet_index`` for joining to the grid.
    """
    has_pattern = F.col("sheet_name").isNotNull() & (F.col("sheet_name") != "")
    base = routed.select(*ENTRY, "source_path", F.when(has_pattern, F.lit("pattern")).otherwise(F.lit("detect"))
                         .alias("method"))
    r = resolved.select(*ENTRY, F.col("resolved_sheet").alias("_rs"), F.col("status").alias("_rstat"))
    present = landing.select(F.col("path").alias("_lp")).distinct()
    d = detected.select(F.col("path").alias("_dp"), F.col("sheet_index").alias("_di"), F.col("sheet_name").alias("_dn"),
                        F.col("status").alias("_dstat"))
    j = (base.join(r, ENTRY, "left")
         .join(present, F.col("source_path") == F.col("_lp"), "left")
         .join(d, F.col("source_path") == F.col("_dp"), "left"))
    det_status = F.when(F.col("source_path").isNull() | F.col("_lp").isNull(), F.lit("missing_file")) \
        .otherwise(F.coalesce(F.col("_dstat"), F.lit("unreadable")))
    status = F.when(F.col("method") == "pattern", F.col("_rstat")).otherwise(det_status)
    name = F.when(F.col("method") == "pattern", F.col("_rs")).otherwise(F.col("_dn"))
    out = j.select(*ENTRY, "source_path", "method", status.alias("status"), name.alias("_name"), F.col("_di"))
    return out.select(*ENTRY, "source_path", "method",
                      F.when(F.col("status") == "ok", F.col("_name")).alias("sheet_name"), "status")


def attach_sheet_index(selected: DataFrame, sheets: DataFrame) -> DataFrame:
    """Selected ('ok') entries with the index of their sheet in the workbook."""
    cat = sheets.filter(F.col("error").isNull()).select(F.col("path").alias("_p"), "sheet_index",
                                                        F.col("sheet_name").alias("_n"))
    ok = selected.filter(F.col("status") == "ok")
    j = ok.join(cat, (F.col("source_path") == F.col("_p")) & (F.col("sheet_name") == F.col("_n")), "left")
    # Two sheets of one workbook cannot share a name, so at most one match.
    return j.drop("_p", "_n")


# --------------------------------------------------------------------------- header and data rows


def skip_rows_array(skip: Column) -> Column:
    """Row indexes to skip: a count n gives 0..n-1, a list '[0,1]' those indexes, NULL none."""
    empty = F.array().cast("array<int>")
    as_list = F.from_json(skip, "array<int>")
    count = skip.try_cast("int")
    seq = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty)
    return (F.when(skip.isNull(), empty)
            .when(F.trim(skip).startswith("["), F.coalesce(as_list, empty))
            .otherwise(F.coalesce(seq, empty)))


def sheet_rows(entries: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid rows of each selected entry's sheet after the skipped rows.

    ``entries``: pipeline_id, entry_index, source_path, sheet_index, header_rows_to_skip.
    """
    e = entries.select(*ENTRY, F.col("source_path").alias("path"), "sheet_index",
                       skip_rows_array(F.col("header_rows_to_skip")).alias("_skip"))
    g = grid.filter(F.col("row_index").isNotNull()).select("path", "sheet_index", "row_index", "cells")
    j = g.join(e, ["path", "sheet_index"])
    return j.filter(~F.array_contains(F.col("_skip"), F.col("row_index").cast("int"))).select(
        *ENTRY, "row_index", "cells")


def without_footer(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Leave out each entry's last ``footer_rows_to_skip`` data rows; the header row always stays."""
    sheet = Window.partitionBy(*ENTRY)  # at most the rows of one sheet
    counted = rows.join(entries.select(*ENTRY, F.col("footer_rows_to_skip").try_cast("bigint").alias("_footer")), ENTRY)
    return (counted.withColumns({"_from_end": F.row_number().over(sheet.orderBy(F.desc("row_index"))),
                                 "_header": F.min("row_index").over(sheet)})
            .filter((F.col("_from_end") > F.coalesce("_footer", F.lit(0))) | (F.col("row_index") == F.col("_header")))
            .select(*rows.columns))


def header_names(cells: Column, width: Column) -> Column:
    """Header texts for positions 0..width-1: empty ones 'Unnamed: i', repeats 'X.1', 'X.2'..."""
    raw = F.transform(F.sequence(F.lit(0), width - 1),
                      lambda i: F.coalesce(F.get(cells, i), F.concat(F.lit("Unnamed: "), i.cast("string"))))
    return F.transform(raw, lambda x, i: F.when(
        F.size(F.filter(F.slice(raw, 1, i), lambda y: y == x)) == 0, x).otherwise(
        F.concat(x, F.lit("."), F.size(F.filter(F.slice(raw, 1, i), lambda y: y == x)).cast("string"))))


def split_header(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data): per entry its header row and width; the data rows under it."""
    hdr = rows.groupBy(*ENTRY).agg(F.min("row_index").alias("header_index"),
                                   F.min_by("cells", "row_index").alias("header_cells"))
    data = rows.join(hdr.select(*ENTRY, "header_index"), ENTRY).filter(F.col("row_index") > F.col("header_index")) \
        .select(*ENTRY, "row_index", "cells")
    widths = data.groupBy(*ENTRY).agg(F.max(F.size("cells")).alias("_dw"), F.count(F.lit(1)).alias("data_rows"))
    h = hdr.join(widths, ENTRY, "left").select(
        *ENTRY, "header_index", "header_cells",
        F.greatest(F.coalesce(F.size("header_cells"), F.lit(0)), F.coalesce("_dw", F.lit(0))).alias("width"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))
    h = h.withColumn("headers", header_names(F.col("header_cells"), F.col("width")))
    return h, data


def promote_header(headers: DataFrame, data: DataFrame) -> DataFrame:
    """One row per (entry, data row, position): the header text and the cell value."""
    j = data.join(headers.select(*ENTRY, "headers", "width"), ENTRY)
    ex = j.select(*ENTRY, "row_index", "cells", "headers",
                  F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    return ex.filter(F.col("position") >= 0).select(
        *ENTRY, "row_index", F.col("position").cast("int").alias("position"),
        F.get("headers", F.col("position")).alias("header"), F.get("cells", F.col("position")).alias("value"))


def column_profile(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Per (entry, position): header, non-missing data cells, and whether the load drops it.

    Empty columns (no non-missing data cell) are dropped even with a header; kept columns
    whose header is only white space are removed too.
    """
    cells = (data.select(*ENTRY, F.posexplode("cells").alias("position", "value"))
             .filter(~is_missing(F.col("value")))
             .groupBy(*ENTRY, "position").agg(F.count(F.lit(1)).alias("data_cells")))
    pos = headers.select(*ENTRY, F.posexplode("headers").alias("position", "header"))
    j = pos.join(cells, ENTRY + ["position"], "left")
    data_cells = F.coalesce("data_cells", F.lit(0)).cast("bigint")
    return j.select(*ENTRY, F.col("position").cast("int").alias("position"), "header",
                    data_cells.alias("data_cells"), (data_cells == 0).alias("dropped"),
                    ((data_cells > 0) & F.col("header").rlike(_WS_ONLY)).alias("blank_header"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unique_column_names(headers: pd.Series) -> pd.Series:
    """Per entry, cleaned and de-duplicated column names for its kept headers (in order)."""
    return headers.map(lambda hs: unique_names([column_identifier(h) for h in hs]) if hs is not None else None)


def normalize_column_names(profile: DataFrame) -> DataFrame:
    """Kept positions with unique ASCII column names (NULL when the name cleans to nothing)."""
    kept = profile.filter(~F.col("dropped") & ~F.col("blank_header"))
    per_entry = kept.groupBy(*ENTRY).agg(F.array_sort(F.collect_list(F.struct("position", "header"))).alias("_k"))
    named = per_entry.select(*ENTRY, "_k", _unique_column_names(F.transform("_k", lambda x: x["header"])).alias("_n"))
    z = named.select(*ENTRY, F.posexplode("_k").alias("_i", "k"), "_n")
    return z.select(*ENTRY, F.col("k.position").alias("position"), F.col("k.header").alias("header"),
                    F.get("_n", F.col("_i")).alias("column_name"))


def clean_records(data: DataFrame, names: DataFrame) -> DataFrame:
    """Data rows as cells under their final column names, with the content hash of each row."""
    field = F.struct("column_name", "position")
    fields = (names.filter(F.col("column_name").isNotNull()).groupBy(*ENTRY)
              .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("_kept"),
                   F.array_sort(F.collect_list(F.when(~F.lower("column_name").isin(*LINEAGE_COLUMNS), field))).alias("_hashed")))

    def values(fields: str) -> Column:
        return F.transform(fields, lambda f: unify_missing(F.get(F.col("cells"), f["position"])))

    hashed = F.transform(values("_hashed"), lambda v: F.coalesce(v, F.lit(NULL_TEXT)))
    return data.join(fields, ENTRY).select(
        *ENTRY, "row_index", F.transform("_kept", lambda f: f["column_name"]).alias("columns"),
        values("_kept").alias("cells"), F.sha2(F.array_join(hashed, HASH_SEPARATOR), 256).alias("row_hash"))


def find_empty_sheets(entries: DataFrame, headers: DataFrame, profile: DataFrame) -> DataFrame:
    """Selected entries left with no data rows ('no_rows') or no kept column ('no_columns')."""
    kept = profile.groupBy(*ENTRY).agg(F.count_if(~F.col("dropped") & ~F.col("blank_header")).alias("_kept"))
    j = (entries.select(*ENTRY, "source_path", "sheet_name")
         .join(headers.select(*ENTRY, "data_rows"), ENTRY, "left")
         .join(kept, ENTRY, "left"))
    reason = (F.when(F.coalesce("data_rows", F.lit(0)) == 0, F.lit("no_rows"))
              .when(F.coalesce("_kept", F.lit(0)) == 0, F.lit("no_columns")))
    return j.select(*ENTRY, "source_path", "sheet_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def header_drift_report(names: DataFrame) -> DataFrame:
    """Per normalised column name: entries using it and the raw header spellings behind it."""
    n = names.filter(F.col("column_name").isNotNull())
    return n.groupBy("column_name").agg(
        F.count_distinct(F.col("pipeline_id"), F.col("entry_index")).alias("entries"),
        F.array_sort(F.collect_set("header")).alias("spellings"))


# --------------------------------------------------------------------------- landing-area reports


def missing_token_census(grid: DataFrame) -> DataFrame:
    """Per missing-value token: cells holding it exactly and sheets holding one."""
    cells = grid.select("path", "sheet_index", F.explode("cells").alias("token")).filter(
        F.col("token").isin(*MISSING_TOKENS))
    return cells.groupBy("token").agg(F.count(F.lit(1)).alias("cells"),
                                      F.count_distinct("path", "sheet_index").alias("sheets"))


def footer_total_rows(grid: DataFrame) -> DataFrame:
    """Rows whose first cell reads 'total' (trimmed, any case), and whether they end their sheet."""
    rows = grid.filter(F.col("row_index").isNotNull())
    last = rows.filter(F.exists("cells", lambda x: x.isNotNull())).groupBy("path", "sheet_index").agg(
        F.max("row_index").alias("_last"))
    first = F.lower(F.regexp_replace(F.get("cells", 0), _EDGE_WS, ""))
    tot = rows.filter(first == "total").select("path", "sheet_index", "sheet_name", "row_index")
    return tot.join(last, ["path", "sheet_index"], "left").select(
        "path", "sheet_index", "sheet_name", "row_index",
        (F.col("row_index") >= F.coalesce("_last", F.col("row_index"))).alias("last_row"))


def landing_scan_errors(grid: DataFrame, listing: DataFrame) -> DataFrame:
    """Files of the landing area that are not readable workbooks, with the reason and size."""
    bad = grid.filter(F.col("error").isNotNull()).select("path", "error").distinct()
    return bad.join(listing, "path", "left").select("path", "modification_time", "length", "error")


def destination_column_drift(names: DataFrame, entries: DataFrame) -> DataFrame:
    """Per destination table and column: how many of its feeding entries carry the column.

    A column carried by fewer entries than feed the table loads as NULL for the others;
    ``spellings`` are the raw headers behind it. Column names match ignoring case, as the
    union of a destination's batches does.
    """
    e = entries.select(*ENTRY, "table_name").filter(F.col("table_name").isNotNull())
    n = names.filter(F.col("column_name").isNotNull()).join(e, ENTRY)
    feeders = e.groupBy("table_name").agg(F.count(F.lit(1)).alias("entries"))
    per_col = n.groupBy("table_name", F.lower("column_name").alias("_key")).agg(
        F.min("column_name").alias("column_name"),
        F.count_distinct(*[F.col(c) for c in ENTRY]).alias("entries_with_column"),
        F.array_sort(F.collect_set("header")).alias("spellings"))
    return per_col.join(feeders, "table_name").select(
        "table_name", "column_name", "entries_with_column", "entries", "spellings",
        (F.col("entries_with_column") < F.col("entries")).alias("drifting"))
