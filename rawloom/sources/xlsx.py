"""Decoding one Office Open XML workbook into sheet rows of cell text.

This is the per-file step of the distributed workbook scan: it runs inside Spark tasks
(``mapInArrow``), one file at a time, using only the standard library: ``zipfile``,
``xml.etree`` for the small index parts and a streaming ``expat`` parse for sheets. Cell text follows what a spreadsheet reader renders:

* strings as stored, untrimmed; shared, inline and rich-text strings (runs joined)
* numbers in shortest round-trip form, whole numbers without fraction ('5', '1.5')
* numbers with a date format as 'YYYY-MM-DD HH:MM:SS' in the 1900 or 1904 date system
* booleans 'True'/'False'; formulas give their cached value; error cells are missing
* empty text is missing (None)
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from xml.etree import ElementTree as ET
from xml.parsers import expat

PIECE = 1 << 16  # bytes of a sheet that are parsed at a time

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

_QUOTED = re.compile(r'"[^"]*"')
_BRACKETS = re.compile(r"\[[^\]]*\]")
_ESCAPED = re.compile(r"\\.")
_DATE_CHARS = re.compile(r"[dmyhsDMYHS]")
_REF = re.compile(r"([A-Za-z]+)(\d+)")


class WorkbookError(Exception):
    """The file is not a readable workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el, name: str):
    """Attribute by local name, whatever its namespace."""
    for k, v in el.attrib.items():
        if _local(k) == name:
            return v
    return None


def is_date_format(code: str) -> bool:
    """Whether a custom number format code displays a date or time."""
    if not code or code.lower() == "general":
        return False
    s = _QUOTED.sub("", code)
    s = _ESCAPED.sub("", s)
    s = _BRACKETS.sub("", s)
    s = s.split(";")[0]
    return bool(_DATE_CHARS.search(s))


def column_index(letters: str) -> int:
    """'A' -> 0, 'Z' -> 25, 'AA' -> 26."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(v: str) -> str | None:
    """Shortest round-trip text of a stored number; whole numbers without fraction."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f != f or f in (float("inf"), float("-inf")):
        return repr(f)
    if f.is_integer():
        return str(int(f))
    return repr(f)


def serial_to_text(serial: float, date1904: bool) -> str:
    """A date serial as 'YYYY-MM-DD HH:MM:SS' (rounded to the second)."""
    if date1904:
        base = dt.datetime(1904, 1, 1)
    elif serial < 60:
        base = dt.datetime(1899, 12, 31)  # before the 1900 leap-day bug
    else:
        base = dt.datetime(1899, 12, 30)
    ts = base + dt.timedelta(seconds=round(serial * 86400))
    return ts.strftime("%Y-%m-%d %H:%M:%S")


class Workbook:
    """Index of one workbook: sheet names and parts, shared strings, date styles, epoch."""

    def __init__(self, data: bytes):
        if data is None:
            raise WorkbookError("empty file")
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(data))
        except zipfile.BadZipFile as exc:
            raise WorkbookError(f"not a zip archive: {exc}") from exc
        self.names = set(self.zip.namelist())
        self.workbook_part = self._main_part()
        self.sheets, self.date1904 = self._read_workbook()
        self._sst: list[str] | None = None
        self._date_styles: set[int] | None = None

    # -- parts
    def _read(self, part: str) -> bytes:
        try:
            return self.zip.read(part)
        except KeyError as exc:
            raise WorkbookError(f"missing part {part}") from exc
        except (zipfile.BadZipFile, OSError, EOFError) as exc:
            raise WorkbookError(f"corrupt part {part}: {exc}") from exc

    def _parse(self, part: str):
        try:
            return ET.fromstring(self._read(part))
        except ET.ParseError as exc:
            raise WorkbookError(f"malformed XML in {part}: {exc}") from exc

    def _rels(self, part: str) -> dict[str, tuple[str, str]]:
        folder, name = posixpath.split(part)
        rels_part = posixpath.join(folder, "_rels", name + ".rels")
        if rels_part not in self.names:
            return {}
        out = {}
        for rel in self._parse(rels_part):
            target = rel.get("Target", "")
            if rel.get("TargetMode") == "External":
                continue
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
            out[rel.get("Id")] = (rel.get("Type", ""), path)
        return out

    def _main_part(self) -> str:
        for _id, (typ, path) in self._rels("").items():
            if typ.endswith("/officeDocument"):
                return path
        if "xl/workbook.xml" in self.names:
            return "xl/workbook.xml"
        raise WorkbookError("no workbook part")

    def _read_workbook(self):
        root = self._parse(self.workbook_part)
        rels = self._rels(self.workbook_part)
        date1904 = False
        sheets = []
        for el in root.iter():
            tag = _local(el.tag)
            if tag == "workbookPr":
                date1904 = (_attr(el, "date1904") or "").lower() in ("1", "true")
            elif tag == "sheet":
                rid = _attr(el, "id")
                part = rels.get(rid, ("", None))[1]
                sheets.append((el.get("name"), part))
        if not sheets:
            raise WorkbookError("workbook lists no sheets")
        return sheets, date1904

    def _rel_of_type(self, suffix: str) -> str | None:
        for _id, (typ, path) in self._rels(self.workbook_part).items():
            if typ.endswith(suffix):
                return path
        return None

    # -- lookups
    @property
    def shared_strings(self) -> list[str]:
        if self._sst is None:
            self._sst = []
            part = self._rel_of_type("/sharedStrings")
            if part and part in self.names:
                for si in self._parse(part):
                    if _local(si.tag) == "si":
                        self._sst.append(_string_item(si))
        return self._sst

    @property
    def date_styles(self) -> set[int]:
        if self._date_styles is None:
            self._date_styles = set()
            part = self._rel_of_type("/styles")
            if part and part in self.names:
                root = self._parse(part)
                custom = {}
                for el in root.iter():
                    if _local(el.tag) == "numFmt":
                        try:
                            custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
                        except (TypeError, ValueError):
                            pass
                for el in root:
                    if _local(el.tag) == "cellXfs":
                        for i, xf in enumerate(x for x in el if _local(x.tag) == "xf"):
                            try:
                                fid = int(xf.get("numFmtId", "0"))
                            except ValueError:
                                fid = 0
                            if fid in BUILTIN_DATE_FORMATS or (fid in custom and is_date_format(custom[fid])):
                                self._date_styles.add(i)
        return self._date_styles

    # -- cells
    def _cell_text(self, t: str | None, s: str | None, v: str | None, inline: str | None) -> str | None:
        if t == "inlineStr":
            text = inline
        elif t == "s":
            try:
                text = self.shared_strings[int(v)]
            except (TypeError, ValueError, IndexError):
                text = None
        elif t == "str":
            text = v
        elif t == "b":
            text = None if v is None or v == "" else ("True" if v.strip() in ("1", "true") else "False")
        elif t == "e":
            text = None
        elif t == "d":
            text = None if not v else v.replace("T", " ")[:19]
        else:
            if v is None or v == "":
                return None
            style = int(s) if s and s.isdigit() else 0
            if style in self.date_styles:
                try:
                    text = serial_to_text(float(v), self.date1904)
                except (ValueError, OverflowError):
                    text = number_text(v)
            else:
                text = number_text(v)
        return None if text is None or text == "" else text

    def _feed(self, part: str, parser):
        """Parse a part in pieces, pausing after each so that the caller can take finished rows."""
        try:
            with self.zip.open(part) as fh:
                while piece := fh.read(PIECE):
                    parser.Parse(piece, False)
                    yield
                parser.Parse(b"", True)
                yield
        except expat.ExpatError as exc:
            raise WorkbookError(f"malformed XML in {part}: {exc}") from exc
        except (zipfile.BadZipFile, OSError, EOFError, zlib.error) as exc:
            raise WorkbookError(f"corrupt part {part}: {exc}") from exc

    def check_sheet(self, part: str | None) -> bool:
        """Read a sheet once without keeping it; raises if it or what its cells refer to is broken.

        Returns whether its rows stand in ascending order, as they do in sheets that spreadsheet programs write.
        """
        if part is None or part not in self.names:
            raise WorkbookError(f"sheet part {part} not found")
        last, ordered, kinds = -1, True, set()

        def start(name, attrs):
            nonlocal last, ordered
            if name == "c" or name.endswith("}c"):
                kinds.add(attrs.get("t"))
            elif name == "row" or name.endswith("}row"):
                r = attrs.get("r")
                row = int(r) - 1 if r and r.isdigit() else last + 1
                ordered, last = ordered and row > last, row

        parser = expat.ParserCreate(namespace_separator="}")
        parser.StartElementHandler = start
        for _ in self._feed(part, parser):
            pass
        if "s" in kinds:
            self.shared_strings
        if kinds & {None, "n"}:
            self.date_styles
        return ordered

    def sheet_rows(self, part: str | None, ordered: bool = False):
        """Yield (row_index, cells) for rows 0..last non-empty row; blank inner rows as [].

        With ``ordered`` (see :meth:`check_sheet`) rows leave while the sheet is parsed, so that memory
        doesn't grow with the sheet; otherwise all of them are put in order first.
        """
        if part is None or part not in self.names:
            raise WorkbookError(f"sheet part {part} not found")
        handler = _SheetHandler(self)
        parser = expat.ParserCreate(namespace_separator="}")
        parser.buffer_text = True
        parser.StartElementHandler = handler.start
        parser.EndElementHandler = handler.end
        parser.CharacterDataHandler = handler.chars
        following = 0
        for _ in self._feed(part, parser):
            if not ordered:
                continue
            for i in [i for i in handler.rows if i < handler.row_i]:
                yield from _with_blank_rows(following, i, handler.rows.pop(i))
                following = i + 1
        for i in sorted(handler.rows):
            yield from _with_blank_rows(following, i, handler.rows[i])
            following = i + 1


def _with_blank_rows(following: int, i: int, cells: dict[int, str]):
    """Row ``i`` after the blank ones from ``following`` on."""
    for blank in range(following, i):
        yield blank, []
    yield i, [cells.get(j) for j in range(max(cells) + 1)]


class _SheetHandler:
    """Streaming (expat) collection of non-empty cell texts of one worksheet part.

    Only elements that matter are tracked: rows, cells, values and inline strings
    (phonetic runs left out). Memory holds the non-empty cells only, never a tree.
    """

    def __init__(self, wb: Workbook):
        self.wb = wb
        self.rows: dict[int, dict[int, str]] = {}
        self.row_i = -1
        self.col_i = -1
        self.t = self.s = None
        self.buf: list[str] | None = None
        self.v: str | None = None
        self.inline: list[str] | None = None
        self.phonetic = 0
        self.names: dict[str, str] = {}

    def _local(self, name: str) -> str:
        n = self.names.get(name)
        if n is None:
            n = self.names[name] = name.rsplit("}", 1)[-1].rsplit(":", 1)[-1]
        return n

    def start(self, name, attrs):
        tag = self._local(name)
        if tag == "c":
            ref = attrs.get("r")
            m = _REF.match(ref) if ref else None
            self.col_i = column_index(m.group(1)) if m else self.col_i + 1
            self.t = attrs.get("t")
            self.s = attrs.get("s")
            self.v = None
            self.inline = None
        elif tag == "v":
            self.buf = []
        elif tag == "row":
            r = attrs.get("r")
            self.row_i = int(r) - 1 if r and r.isdigit() else self.row_i + 1
            self.col_i = -1
        elif tag == "is":
            self.inline = []
        elif tag == "rPh":
            self.phonetic += 1
        elif tag == "t" and self.inline is not None and not self.phonetic:
            self.buf = []

    def end(self, name):
        tag = self._local(name)
        if tag == "v":
            self.v = "".join(self.buf) if self.buf is not None else None
            self.buf = None
        elif tag == "t" and self.buf is not None and self.inline is not None:
            self.inline.append("".join(self.buf))
            self.buf = None
        elif tag == "rPh":
            self.phonetic -= 1
        elif tag == "c":
            inline = "".join(self.inline) if self.inline is not None else None
            text = self.wb._cell_text(self.t, self.s, self.v, inline)
            if text is not None:
                row = self.rows.get(self.row_i)
                if row is None:
                    row = self.rows[self.row_i] = {}
                row[self.col_i] = text
            self.inline = None

    def chars(self, data):
        if self.buf is not None:
            self.buf.append(data)


def _string_item(el) -> str:
    """Text of a shared or inline string item: plain text or rich-text runs joined (phonetic runs left out)."""
    parts = []
    for child in el:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


def decode(data: bytes) -> list[tuple]:
    """All rows of :func:`stream_rows`."""
    return list(stream_rows(data))


def stream_rows(data: bytes):
    """Decode a file into grid rows ``(sheet_index, sheet_name, row_index, cells)``, yielded while parsing.

    An empty sheet gives one row with row_index and cells None. Raises ``WorkbookError``
    when the file is not a readable workbook; nothing is yielded in that case because
    every sheet is checked first.
    """
    wb = Workbook(data)
    return _decoded_rows(wb, [wb.check_sheet(part) for _name, part in wb.sheets])


def _decoded_rows(wb: Workbook, ordered: list[bool]):
    for i, (name, part) in enumerate(wb.sheets):
        n = 0
        for row_index, cells in wb.sheet_rows(part, ordered[i]):
            yield i, name, row_index, cells
            n += 1
        if n == 0:
            yield i, name, None, None


def sheet_names(data: bytes) -> list[str]:
    """Sheet names in workbook order, reading the workbook index only."""
    return [name for name, _part in Workbook(data).sheets]
