"""Workbook decoding: cell rules, sheet catalogue and the distributed scan."""

from __future__ import annotations

import pytest

from rawloom.sources import workbooks as W
from rawloom.sources import xlsx
from tests.xlsx_samples import EXPECTED_DATA, sample_workbook, workbook


def test_decode_cells():
    rows = xlsx.decode(sample_workbook())
    data = [(r, c) for i, _n, r, c in rows if i == 1]
    assert data == EXPECTED_DATA
    assert (2, "Blank", None, None) in rows
    assert xlsx.sheet_names(sample_workbook()) == ["Cover", "Data 2024", "Blank"]


def test_1904_epoch_shifts_dates():
    rows = xlsx.decode(sample_workbook(date1904=True))
    cells = {r: c for i, _n, r, c in rows if i == 1}
    assert cells[1][3] == "2028-03-02 00:00:00"


@pytest.mark.parametrize("data", [b"not a workbook at all", b"", b"PK\x03\x04broken"])
def test_unreadable_files_raise(data):
    with pytest.raises(xlsx.WorkbookError):
        xlsx.decode(data)


def test_number_text():
    assert xlsx.number_text("5.0") == "5"
    assert xlsx.number_text("1.5") == "1.5"
    assert xlsx.number_text("0.1") == "0.1"
    assert xlsx.number_text("-3") == "-3"
    assert xlsx.number_text("1E+20") == "100000000000000000000"


def test_date_format_detection():
    assert xlsx.is_date_format("yyyy-mm-dd")
    assert xlsx.is_date_format("[$-409]d-mmm-yy;@")
    assert not xlsx.is_date_format('#,##0.00 "days"')
    assert not xlsx.is_date_format("General")


def test_scan_and_catalogue_in_spark(spark):
    files = spark.createDataFrame(
        [("/landing/a b/it's.xlsx", sample_workbook()), ("/landing/bad.xlsx", b"nope"),
         ("/landing/copy.xlsx", sample_workbook(date1904=True))], "path string, content binary")
    grid = W.scan_workbooks(files)
    assert grid.schema.simpleString() == ("struct<path:string,sheet_index:int,sheet_name:string,row_index:bigint,"
                                          "cells:array<string>,error:string>")
    rows = grid.collect()
    bad = [r for r in rows if r.path == "/landing/bad.xlsx"]
    assert len(bad) == 1 and bad[0].error and bad[0].sheet_index is None
    data = sorted((r.row_index, list(r.cells)) for r in rows if r.path.endswith("it's.xlsx") and r.sheet_index == 1)
    assert data == EXPECTED_DATA
    sheets = W.list_sheets(files).collect()
    assert sorted((r.path, r.sheet_index, r.sheet_name) for r in sheets if r.error is None)[:3] == [
        ("/landing/a b/it's.xlsx", 0, "Cover"), ("/landing/a b/it's.xlsx", 1, "Data 2024"),
        ("/landing/a b/it's.xlsx", 2, "Blank")]
    assert [r.error is not None for r in sheets if r.path == "/landing/bad.xlsx"] == [True]


def test_rows_leave_while_a_large_sheet_is_parsed():
    import tracemalloc

    def peak(rows: int) -> tuple[int, int]:
        xml = "".join(f'<row r="{2 * i + 1}"><c r="B{2 * i + 1}"><v>{i}</v></c></row>' for i in range(rows))
        book = workbook([("Data", xml)], [])
        tracemalloc.start()
        count = sum(1 for _ in xlsx.stream_rows(book))
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return count, size

    (few, small), (many, large) = peak(5_000), peak(50_000)
    assert (few, many) == (9_999, 99_999)
    assert large < 1.5 * small


def test_rows_out_of_order_and_late_damage():
    row = '<row r="{0}"><c r="A{0}"><v>{0}</v></c></row>'
    mixed = workbook([("Data", row.format(3) + row.format(1))], [])
    assert [(r, cells) for _i, _n, r, cells in xlsx.decode(mixed)] == [(0, ["1"]), (1, []), (2, ["3"])]
    broken = workbook([("Good", row.format(1)), ("Bad", "".join(map(row.format, range(1, 9000))) + "<row>")], [])
    with pytest.raises(xlsx.WorkbookError):
        xlsx.stream_rows(broken)


def test_files_of_a_folder_are_decoded_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(sample_workbook())
    for scan in (W.scan_workbooks, W.list_sheets):
        plan = scan(W.read_landing(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
