"""Jobs over the control tables and the landing area of workbooks.

``Landing`` wires the operators together for one folder of tables: configuration,
mapping entries, routes, the sheet catalogue, the decoded grid and sheet selection.
Every attribute is a lazy DataFrame; each job function returns one of them (or a
report built on them) for a session and a folder of ``<name>.parquet`` tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.operators import control as C
from rawloom.operators import sheets as S
from rawloom.operators.revisions import load_lineage
from rawloom.session import checkpoint_dir
from rawloom.sources import workbooks as W
from rawloom.sources.tables import load_table


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint to the shared checkpoint folder.

    Used for frames that many later steps share (the decoded grid, the selection and
    the header split): they are computed once, survive executor loss, and keep plans
    of the derived reports small.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Landing:
    """The derived frames of one set of control tables and one landing area."""

    def __init__(self, spark: SparkSession, base_dir: str, skip_marker: str = C.DEFAULT_SKIP_MARKER,
                 files: DataFrame | None = None, apply_footer: bool = False):
        """``apply_footer`` leaves out the footer rows that a mapping entry excludes; else they load as data."""
        self.spark = spark
        self.base_dir = base_dir
        self.skip_marker = skip_marker
        self._files = files
        self._from_table = files is None
        self.apply_footer = apply_footer

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    def for_pipelines(self, pipeline_names: DataFrame) -> "Landing":
        """The same tables, with the landing area cut to the workbooks these pipelines read.

        A run then decodes only its own inputs instead of every file that ever landed;
        the semi-join runs before any file bytes are read by the decoder.
        """
        ids = self.pipelines.join(pipeline_names.select("pipeline_name").distinct(), "pipeline_name", "left_semi")
        paths = self.source_files.join(ids.select("pipeline_id"), "pipeline_id", "left_semi").select("path").distinct()
        files = self.table("workbook_files") if self._files is None else self._files
        cut = Landing(self.spark, self.base_dir, self.skip_marker, files.join(paths, "path", "left_semi"), self.apply_footer)
        cut._from_table = self._from_table
        return cut

    # -- control
    @cached_property
    def pipelines(self) -> DataFrame:
        return self.table("pipeline")

    @cached_property
    def parameters(self) -> DataFrame:
        return self.table("pipeline_parameter")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("pipeline_file")

    @cached_property
    def audit(self) -> DataFrame:
        return self.table("file_store_metadata")

    @cached_property
    def history(self) -> DataFrame:
        return self.table("pipeline_history")

    @cached_property
    def config(self) -> DataFrame:
        return materialize(C.pipeline_config(self.pipelines, self.parameters))

    @cached_property
    def problems(self) -> DataFrame:
        """Configuration problems per pipeline (see ``validate_config``)."""
        return materialize(C.validate_config(self.pipelines, self.parameters, self.skip_marker))

    @cached_property
    def entries(self) -> DataFrame:
        return materialize(C.expand_sheet_mapping(self.config))

    @cached_property
    def routes(self) -> DataFrame:
        return C.route_entries(self.entries, self.config)

    @cached_property
    def routed(self) -> DataFrame:
        """Valid entries with their mapping fields, source workbook and destination table."""
        ok = self.entries.filter(F.col("status") == "ok").drop("status")
        return materialize(ok.join(self.routes, ["pipeline_id", "entry_index"]))

    @cached_property
    def source_files(self) -> DataFrame:
        return C.source_files(self.config, self.entries)

    @cached_property
    def parameter_config(self) -> DataFrame:
        """Configuration keyed by every pipeline id of the parameters, known to ``pipeline`` or not."""
        ids = self.parameters.select("pipeline_id").distinct().withColumn("pipeline_name", F.lit(None).cast("string"))
        return C.pipeline_config(ids, self.parameters)

    @cached_property
    def configured_paths(self) -> DataFrame:
        """(pipeline_id, path, role): every master value and every valid override."""
        masters = (self.parameters.filter((F.col("variable_name") == "workbook_path") & F.col("variable_value").isNotNull()
                                          & (F.col("variable_value") != ""))
                   .select("pipeline_id", F.col("variable_value").alias("path"), F.lit("master").alias("role")))
        e = C.expand_sheet_mapping(self.parameter_config)
        overrides = (e.filter((F.col("status") == "ok") & F.col("workbook_path").isNotNull() & (F.col("workbook_path") != ""))
                     .select("pipeline_id", F.col("workbook_path").alias("path"), F.lit("override").alias("role")))
        both = masters.unionByName(overrides)
        return both.groupBy("pipeline_id", "path").agg(F.min("role").alias("role"))  # 'master' < 'override'

    # -- landing area
    @cached_property
    def files(self) -> DataFrame:
        return self._files if self._files is not None else self.table("workbook_files")

    @cached_property
    def listing(self) -> DataFrame:
        """The landing listing without file bytes."""
        return self.files.select("path", "modification_time", "length")

    @cached_property
    def contents(self) -> DataFrame:
        """Path and bytes of every file, those of a table spread over tasks."""
        contents = self.files.select("path", "content")
        return W.spread(contents) if self._from_table else contents

    @cached_property
    def sheets(self) -> DataFrame:
        return materialize(W.list_sheets(self.contents))

    @cached_property
    def grid(self) -> DataFrame:
        return materialize(W.scan_workbooks(self.contents))

    # -- sheet selection and cleaning
    @cached_property
    def pattern_entries(self) -> DataFrame:
        r = self.routed
        return r.filter(F.col("sheet_name").isNotNull() & (F.col("sheet_name") != "")).select(
            "pipeline_id", "entry_index", "source_path", F.col("sheet_name").alias("pattern"))

    @cached_property
    def resolved(self) -> DataFrame:
        return S.resolve_sheet_patterns(self.pattern_entries, self.sheets)

    @cached_property
    def detected(self) -> DataFrame:
        return S.detect_data_sheets(self.grid)

    @cached_property
    def selected(self) -> DataFrame:
        return materialize(S.select_entry_sheets(self.routed, self.resolved, self.detected, self.listing))

    @cached_property
    def chosen(self) -> DataFrame:
        """Entries with an 'ok' sheet, its index and the entry's rows to skip."""
        idx = S.attach_sheet_index(self.selected, self.sheets)
        return materialize(idx.join(self.routed.select("pipeline_id", "entry_index", "header_rows_to_skip",
                                                       "footer_rows_to_skip", "destination_table", "table_name"),
                                    ["pipeline_id", "entry_index"]))

    @cached_property
    def header_and_data(self) -> tuple[DataFrame, DataFrame]:
        rows = S.sheet_rows(self.chosen, self.grid)
        h, d = S.split_header(materialize(S.without_footer(rows, self.chosen) if self.apply_footer else rows))
        return materialize(h), d

    @cached_property
    def profile(self) -> DataFrame:
        h, d = self.header_and_data
        return materialize(S.column_profile(h, d))

    @cached_property
    def column_names(self) -> DataFrame:
        return materialize(S.normalize_column_names(self.profile))

    @cached_property
    def empty_sheets(self) -> DataFrame:
        h, _ = self.header_and_data
        return S.find_empty_sheets(self.chosen, h, self.profile)


# --------------------------------------------------------------------------- configuration jobs


def load_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pipeline with its five settings and conflicting ones."""
    return Landing(spark, base_dir).config


def runnable_loads(spark: SparkSession, base_dir: str, skip_marker: str = C.DEFAULT_SKIP_MARKER) -> DataFrame:
    """Pipelines left after dropping legacy-catalog ones."""
    return C.runnable_pipelines(Landing(spark, base_dir).config, skip_marker).select(
        "pipeline_id", "pipeline_name", "db_catalog")


def attach_etl_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ids with their single load id, or flagged as conflicting."""
    return C.attach_etl_id(load_table(spark, base_dir, "pipeline_history"))


def expand_sheet_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sheet-mapping entry, or a status row for a missing or invalid mapping."""
    return Landing(spark, base_dir).entries


def route_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entry's source workbook and qualified destination table."""
    return Landing(spark, base_dir).routes


def source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct input workbooks per pipeline."""
    return Landing(spark, base_dir).source_files


def archive_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive and failure destinations of every input workbook."""
    ld = Landing(spark, base_dir)
    return C.archive_destinations(ld.source_files, ld.config)


def validate_load_config(spark: SparkSession, base_dir: str, skip_marker: str = C.DEFAULT_SKIP_MARKER) -> DataFrame:
    """Every configuration problem, per pipeline."""
    ld = Landing(spark, base_dir)
    return C.validate_config(ld.pipelines, ld.parameters, skip_marker)


def destination_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination tables fed by several mapping entries."""
    return C.destination_collisions(Landing(spark, base_dir).routes)


# --------------------------------------------------------------------------- ledger and audit jobs


def current_file_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest ledger registration of every file name."""
    return C.current_file_ids(load_table(spark, base_dir, "pipeline_file"))


def failed_files_to_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks whose last load failed and that still wait in the landing area."""
    ld = Landing(spark, base_dir)
    return C.failed_files_to_retry(ld.ledger, ld.listing)


def stale_active_files(spark: SparkSession, base_dir: str, as_of: Column | str | None = None,
                       max_age_hours: int = 24) -> DataFrame:
    """Ledger rows left Active by stopped runs (superseded, or older than ``max_age``)."""
    ts = F.current_timestamp() if as_of is None else (F.lit(as_of) if isinstance(as_of, str) else as_of)
    return C.stale_active_files(load_table(spark, base_dir, "pipeline_file"), F.to_timestamp(ts), max_age_hours)


def file_reload_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each workbook name was registered and how its loads ended."""
    return C.file_reload_history(load_table(spark, base_dir, "pipeline_file"))


def audit_ledger_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows without a successful file, and successful files without audit rows."""
    ld = Landing(spark, base_dir)
    return C.audit_ledger_reconcile(ld.audit, ld.ledger)


def monthly_load_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets, files and pipelines loaded per destination and month."""
    return C.monthly_load_volume(load_table(spark, base_dir, "file_store_metadata"))


def destination_row_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination table and load: its rows by state, its ledger files and its audited sheets."""
    rows, ledger, audit = (load_table(spark, base_dir, t) for t in ("raw_table_rows", "pipeline_file", "file_store_metadata"))
    return load_lineage(rows, ledger.select("file_id", "file_name", "file_status", "created_date"), audit)


def orphan_file_ids(spark: SparkSession, base_dir: str,
                    tables: tuple[str, ...] = ("bronze_perf", "incoming_perf", "external_perf")) -> DataFrame:
    """File ids on data rows that the ledger does not know."""
    known = load_table(spark, base_dir, "pipeline_file").select("file_id").distinct()
    parts = [load_table(spark, base_dir, t).filter(F.col("file_id").isNotNull())
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
             for t in tables]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.join(known, "file_id", "left_anti").select("table_name", "file_id", "rows")


def file_lineage_trace(spark: SparkSession, base_dir: str, table: str = "bronze_perf") -> DataFrame:
    """Every load of a raw table traced to its ledger file, with active and total rows."""
    from rawloom.functions.flags import active_expr, flag_column

    raw = load_table(spark, base_dir, table)
    f = flag_column(raw)
    active = active_expr(F.col(f)) if f else F.lit(True)
    g = raw.groupBy("etl_id", "file_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(active).alias("active_rows"))
    led = load_table(spark, base_dir, "pipeline_file").select("file_id", "file_name", "file_path", "file_status",
                                                              "created_date")
    return g.join(led, "file_id", "left").select("etl_id", "file_id", "rows", "active_rows", "file_name", "file_path",
                                                 "file_status", "created_date")


# --------------------------------------------------------------------------- landing-area jobs


def list_workbook_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet catalogue of every workbook in the landing area."""
    return Landing(spark, base_dir).sheets


def scan_workbook_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workbook decoded into the grid of sheet rows."""
    return Landing(spark, base_dir).grid


def detect_data_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook, the sheet with the most data rows."""
    return Landing(spark, base_dir).detected


def resolve_sheet_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entry's sheet pattern matched against its workbook's sheets."""
    return Landing(spark, base_dir).resolved


def select_entry_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet every mapping entry reads, by pattern or detection."""
    return Landing(spark, base_dir).selected


def missing_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured workbooks that the landing area does not hold."""
    ld = Landing(spark, base_dir)
    present = ld.listing.select("path").distinct()
    return ld.configured_paths.join(present, "path", "left_anti").select("pipeline_id", "path", "role")


def unconfigured_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks in the landing area that no configuration reads."""
    ld = Landing(spark, base_dir)
    configured = ld.configured_paths.select("path").distinct()
    return ld.listing.join(configured, "path", "left_anti")


def duplicate_workbook_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks whose bytes are identical under different paths."""
    files = Landing(spark, base_dir).files
    h = files.select("path", "length", F.sha2(F.col("content"), 256).alias("content_sha256"))
    g = h.groupBy("content_sha256").agg(F.count_distinct("path").alias("copies"),
                                        F.array_sort(F.collect_set("path")).alias("paths"), F.max("length").alias("length"))
    return g.filter(F.col("copies") >= 2).select("content_sha256", "copies", "paths", "length")


def file_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook base names shared by files in different folders."""
    lst = Landing(spark, base_dir).listing.select("path").distinct()
    g = lst.groupBy(C.base_name(F.col("path")).alias("file_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("path")).alias("paths"),
        F.count_distinct(C.folder_of(F.col("path"))).alias("folders"))
    return g.filter(F.col("_n") >= 2).select("file_name", "paths", "folders")


def promote_sheet_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data cells of every selected sheet under their header names."""
    h, d = Landing(spark, base_dir).header_and_data
    return S.promote_header(h, d)


def drop_empty_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selected sheet and position: non-missing data cells and whether the column is dropped."""
    return Landing(spark, base_dir).profile.drop("blank_header")


def drop_blank_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept columns whose header is only white space."""
    p = Landing(spark, base_dir).profile
    return p.filter(F.col("blank_header")).select("pipeline_id", "entry_index", "position", "header")


def find_empty_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected sheets with no rows or no columns left after cleaning."""
    return Landing(spark, base_dir).empty_sheets


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique ASCII column names of every selected sheet's kept headers."""
    return Landing(spark, base_dir).column_names


def clean_sheet_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every selected sheet as clean records under its final column names, without excluded footer rows."""
    landing = Landing(spark, base_dir, apply_footer=True)
    return S.clean_records(landing.header_and_data[1], landing.column_names)


def header_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised column name, the entries using it and its raw spellings."""
    return S.header_drift_report(Landing(spark, base_dir).column_names)


def missing_token_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells holding each missing-value token across the landing area."""
    return S.missing_token_census(Landing(spark, base_dir).grid)


def footer_total_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows at the foot of sheets."""
    return S.footer_total_rows(Landing(spark, base_dir).grid)


def landing_scan_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing files that are not readable workbooks, with the decoder's reason."""
    ld = Landing(spark, base_dir)
    return S.landing_scan_errors(ld.grid, ld.listing)


def destination_column_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination and column, how many of the sheets feeding it carry the column."""
    ld = Landing(spark, base_dir)
    return S.destination_column_drift(ld.column_names, ld.chosen)
