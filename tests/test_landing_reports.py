"""The reports on a landing area, each on one small set of made-up workbooks."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rawloom.plans import landing
from tests.xlsx_samples import workbook


def _sheet(*rows: list[str | None]) -> str:
    """Sheet rows from texts; None leaves a cell out."""
    def cell(text: str, at: str) -> str:
        return f'<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    return "".join(f'<row r="{i}">' + "".join(cell(v, f"{'ABCDEFG'[j]}{i}") for j, v in enumerate(r) if v is not None) + "</row>"
                   for i, r in enumerate(rows, 1))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Loads 1 (a good sheet), 2 (a sheet with a header only) and 3 (its workbook is missing); one stray copy."""
    base = str(tmp_path_factory.mktemp("landing"))
    sales = workbook([("Notes", _sheet(["read me"])),
                      ("Sales", _sheet(["Report of March"], ["Site Code", "Año", "Empty", " ", "Site Code"],
                                       ["S1", "N/A", None, "x", "1"], ["S2", "2024", "NULL", "y", "2"], ["Total", None, None, None, "3"]))])
    bare = workbook([("Only", _sheet(["Site Code", "Units"]))])
    day = dt.datetime(2024, 3, 1)
    files = [("/in/sales.xlsx", sales), ("/in/bare.xlsx", bare), ("/in/old/copy.xlsx", sales)]

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    save("workbook_files", [(p, day, len(b), b) for p, b in files], "path string, modification_time timestamp_ntz, length long, content binary")
    save("pipeline", [(1, "sales"), (2, "bare"), (3, "lost")], "pipeline_id long, pipeline_name string")
    mappings = {1: {"destination_table": "Sales", "sheet_name": "Sal", "header_rows_to_skip": 1}, 2: {"destination_table": "Bare", "sheet_name": "Only"},
                3: {"destination_table": "Lost"}}
    settings = [(i, k, v) for i, n in ((1, "sales"), (2, "bare"), (3, "lost")) for k, v in {
        "workbook_path": f"/in/{n}.xlsx", "db_catalog": "c.s", "archive_folder": "/a", "failure_folder": "/f",
        "sheet_mapping": json.dumps([mappings[i]])}.items()]
    save("pipeline_parameter", settings, "pipeline_id long, variable_name string, variable_value string")
    save("pipeline_history", [("run-1", 5)], "job_run_id string, etl_id long")
    save("scheduled_runs", [("sales", "run-1"), ("bare", "run-1")], "pipeline_name string, job_run_id string")
    save("file_store_metadata", [], "pipeline_name string, file_name string, sheet_name string, destination_table string, "
                                    "load_year int, load_month int")
    return base


S1, S2, TOTAL = ["S1", "N/A", None, "x", "1"], ["S2", "2024", "NULL", "y", "2"], ["Total", None, None, None, "3"]
HEADERS = ["Site Code", "Año", "Empty", " ", "Site Code.1"]

EXPECTED = {
    landing.missing_source_files: [(3, "/in/lost.xlsx", "master")],
    landing.select_entry_sheets: [(1, 0, "/in/sales.xlsx", "pattern", "Sales", "ok"), (2, 0, "/in/bare.xlsx", "pattern", "Only", "ok"),
                                  (3, 0, "/in/lost.xlsx", "detect", None, "missing_file")],
    landing.promote_sheet_header: [(1, 0, row, i, HEADERS[i], cells[i]) for row, cells in ((2, S1), (3, S2), (4, TOTAL)) for i in range(5)],
    landing.drop_empty_columns: [*((1, 0, i, HEADERS[i], n, n == 0) for i, n in enumerate([3, 1, 0, 2, 3])),
                                 (2, 0, 0, "Site Code", 0, True), (2, 0, 1, "Units", 0, True)],
    landing.drop_blank_headers: [(1, 0, 3, " ")],
    landing.find_empty_sheets: [(2, 0, "/in/bare.xlsx", "Only", "no_rows")],
    landing.normalize_column_names: [(1, 0, 0, "Site Code", "Site_Code"), (1, 0, 1, "Año", "Ano"), (1, 0, 4, "Site Code.1", "Site_Code_1")],
    landing.header_drift_report: [("Ano", 1, ["Año"]), ("Site_Code", 1, ["Site Code"]), ("Site_Code_1", 1, ["Site Code.1"])],
    landing.missing_token_census: [("N/A", 2, 2), ("NULL", 2, 2)],
    landing.footer_total_rows: [("/in/old/copy.xlsx", 1, "Sales", 4, True), ("/in/sales.xlsx", 1, "Sales", 4, True)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report_rows(spark, folder, report):
    assert sorted(map(tuple, report(spark, folder).collect()), key=repr) == sorted(EXPECTED[report], key=repr)


def test_files_that_no_load_reads_and_copies(spark, folder):
    assert [r.path for r in landing.unconfigured_landing_files(spark, folder).collect()] == ["/in/old/copy.xlsx"]
    same = landing.duplicate_workbook_content(spark, folder).collect()
    assert [(r.copies, r.paths) for r in same] == [(2, ["/in/old/copy.xlsx", "/in/sales.xlsx"])]
