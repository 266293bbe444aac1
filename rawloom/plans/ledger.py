"""Jobs that change the file ledger: registering a run's inputs and finishing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.operators import control as C
from rawloom.plans.landing import Landing
from rawloom.sources.tables import load_table


def _ts(as_of: Column | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else as_of


def run_arrivals(landing: Landing) -> DataFrame:
    """Distinct input workbooks of the runnable pipelines (paths only)."""
    runnable = C.runnable_pipelines(landing.config, landing.skip_marker).select("pipeline_id")
    return landing.source_files.join(runnable, "pipeline_id", "left_semi").select("path").distinct()


def register_files(spark: SparkSession, base_dir: str, as_of: Column | str | None = None,
                   run_etl_id: int | None = None) -> DataFrame:
    """The whole ledger after registering every input workbook of the runnable pipelines."""
    ld = Landing(spark, base_dir)
    return C.register_files(ld.ledger, run_arrivals(ld), _ts(as_of), run_etl_id)


def set_file_status(spark: SparkSession, base_dir: str, outcomes: DataFrame) -> DataFrame:
    """The whole ledger with the listed file ids finished as 'Success' or 'Failed'."""
    return C.set_file_status(load_table(spark, base_dir, "pipeline_file"), outcomes)
