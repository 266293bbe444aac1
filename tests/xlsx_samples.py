"""Workbooks written by hand, part by part, for decoder tests (all content made up)."""

from __future__ import annotations

import io
import zipfile

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: list[tuple[str, str]], shared: list[str] | None = None, date1904: bool = False,
             styles: str | None = None) -> bytes:
    """A workbook from (sheet name, sheetData inner XML) pairs and shared-string items (raw XML)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/content-types"/>')
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{REL}/officeDocument"'
                   ' Target="xl/workbook.xml"/></Relationships>')
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{entries}</sheets>'
                   "</workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        k = len(sheets)
        rels += f'<Relationship Id="rId{k + 1}" Type="{REL}/styles" Target="styles.xml"/>'
        rels += f'<Relationship Id="rId{k + 2}" Type="{REL}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", styles or (
            f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
            '</numFmts><cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
            '<xf numFmtId="4"/></cellXfs></styleSheet>'))
        sst = "".join(shared or [])
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}" count="{len(shared or [])}">{sst}</sst>')
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData>'
                       "</worksheet>")
    return buf.getvalue()


SHARED = [
    "<si><t>Region</t></si>",
    '<si><t xml:space="preserve">Net Revenue </t></si>',
    "<si><r><t>Rich</t></r><r><rPr><b/></rPr><t> text</t></r><rPh><t>ignored</t></rPh></si>",
    "<si><t>007</t></si>",
    "<si><t>N/A</t></si>",
]

DATA_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>When</t></is>'
    "</c></row>"
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>5.0</v></c><c r="C2" t="b"><v>1</v></c>'
    '<c r="D2" s="1"><v>45352</v></c></row>'
    '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="B4"><v>1.5</v></c><c r="C4" t="e"><v>#DIV/0!</v></c>'
    '<c r="D4" s="2"><v>45352.5</v></c><c r="E4" t="str"><f>A4</f><v>007</v></c></row>'
    '<row r="5"><c r="A5" t="s"><v>4</v></c><c r="B5"><f>B2*2</f><v>10</v></c><c r="C5" t="inlineStr"><is><t></t></is>'
    "</c></row>"
    '<row r="6"><c r="A6" s="3"/><c r="B6" s="3"/></row>'
    '<row r="7"><c r="A7" s="3"/></row>'
)

EXPECTED_DATA = [
    (0, ["Region", "Net Revenue ", None, "When"]),
    (1, ["Rich text", "5", "True", "2024-03-01 00:00:00"]),
    (2, []),
    (3, ["007", "1.5", None, "2024-03-01 12:00:00", "007"]),
    (4, ["N/A", "10"]),
]


def sample_workbook(date1904: bool = False) -> bytes:
    return workbook([("Cover", '<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>'),
                     ("Data 2024", DATA_SHEET), ("Blank", "")], SHARED, date1904)
