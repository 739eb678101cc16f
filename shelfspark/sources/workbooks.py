"""Spreadsheet workbooks (.xlsx) as a Spark source and sink.

A workbook cannot be split, so parallelism is one file per task. Reading lists
the files with the ``binaryFile`` source, and each task decodes its own row by
row. Writing is a Spark data source (``workbooks``): sorted rows stream into the
sheets, and the files of all tasks appear together once the last one is
complete. No workbook passes through the Spark driver or has to fit in memory.

The codec below handles what catalogue spreadsheets use: shared and inline
strings, sparse cells, booleans, numbers and dates. Every cell is read back as
text, a number shown as a date in ISO form.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from ..operators.common import number_rows

# The decode and write functions below run in Python workers. Pickling this
# module's functions by value ships their code with each task, so executors do
# not need the package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

SHEET_ROW_LIMIT = 1_048_576  # rows one worksheet can hold, header included

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _C, _IS, _T, _V = (f"{_NS['m']} {tag}" for tag in ("row", "c", "is", "t", "v"))
# XML 1.0 cannot carry these characters. Workbooks hold them as _xHHHH_, and text
# that looks like that with its first underscore written so.
_ESCAPED = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
# Built-in number formats that show a date, and the signs of one in others, outside
# of quoted text, escaped signs and brackets.
_DATE_FORMATS = {*range(14, 18), 22}
_DATE_SIGNS = re.compile("[yd]", re.IGNORECASE)
_LITERALS = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


# ------------------------------------------------------------------ codec
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(el) -> str:
    return _unescape("".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t")))


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """The cell styles that show numbers as dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    formats = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", _NS)}
    dates = _DATE_FORMATS | {i for i, code in formats.items() if _DATE_SIGNS.search(_LITERALS.sub("", code))}
    return {str(i) for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _iso(serial: str, first: dt.datetime) -> str:
    """A date cell's number of days since ``first`` as ISO text, with the time if it has one."""
    try:
        when = first + dt.timedelta(seconds=round(float(serial) * 86400))
    except (ValueError, OverflowError):
        return serial
    return when.strftime("%Y-%m-%d %H:%M:%S" if when.time() != dt.time() else "%Y-%m-%d")


def decode_first_sheet(file: BinaryIO) -> Iterator[tuple[int, list]]:
    """Yield ``(row_number, cells)`` for each row of the workbook's first sheet;
    cells are text or None, positioned by column. Besides the table of shared
    strings, one row at a time is held."""
    with zipfile.ZipFile(file) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        settings = wb.find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        with z.open(sheet_path) as f:
            rows = _SheetRows(shared, dates, first_day)
            head, mark, rest = f.read(1 << 18).partition(b"<row ")
            yield from rows.feed(head)
            rest = mark + rest
            if not _PLAIN_HEAD.fullmatch(head):
                yield from rows.feed(rest)
                rest = b""
                while block := f.read(1 << 18):
                    yield from rows.feed(block)
            while block := f.read(1 << 18):
                done, end, rest = (rest + block).rpartition(b"</row>")
                yield from rows.read_plain(done + end)
            done, end, rest = rest.rpartition(b"</row>")
            yield from rows.read_plain(done + end)
            yield from rows.feed(rest)
            rows.parser.Parse(b"", True)  # an error if the sheet ends early


# What stands before the rows of a sheet whose tags have no prefixes; and rows and cells as
# most programs write them. Anything else is left to the XML parser.
_PLAIN_HEAD = re.compile(
    rb"""(\xef\xbb\xbf)?(<\?xml version="1.0"( encoding="(?i:utf-8)")?( standalone="yes")?\?>)?\s*"""
    rb"""<worksheet [^<>]*(?<= )xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"[^!]*<sheetData>\s*""")
_PLAIN_ROW = re.compile(r'\s*<row r="(\d+)"[^<>]*(?<!/)>(.*)', re.DOTALL)
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="(\d+)")?(?: t="(\w+)")?(?:/>|>(?:(<is>)<t(?: xml:space="preserve")?>([^<]*)</t></is>|<v>([^<]*)</v>)</c>)')
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&#13;": "\r", "&amp;": "&"}
_ENTITY = re.compile("|".join(_ENTITIES))


class _SheetRows:
    """Takes a sheet's XML block by block and gives its complete rows."""

    def __init__(self, shared: list[str], dates: set[str], first_day: dt.datetime) -> None:
        self.shared, self.dates, self.first_day = shared, dates, first_day
        self.done: list[tuple[int, list]] = []
        self.cells: dict[int, str | None] | None = None  # of the current row
        self.columns: dict[str, int] = {}
        self.days: dict[str, str] = {}
        self.parts: list[str] = []
        self.filled = False
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.buffer_text = True
        self.parser.StartElementHandler, self.parser.EndElementHandler = self._start, self._end

    def feed(self, block: bytes) -> list[tuple[int, list]]:
        self.parser.Parse(block)
        done, self.done = self.done, []
        return done

    def read_plain(self, block: bytes) -> Iterator[tuple[int, list]]:
        """The rows of a block of complete ones. Matching plain rows takes a fraction of the parser's time."""
        for text in block.decode().split("</row>")[:-1]:
            row = _PLAIN_ROW.fullmatch(text)
            coded = "&" in text
            odd = "\r" in text or "<!" in text or "<?" in text or coded and "&" in _ENTITY.sub("", text)
            cells = _PLAIN_CELL.findall(row[2]) if row and not odd else []
            if not cells or len(cells) != text.count("<c"):
                yield from self.feed(f"{text}</row>".encode())
                continue
            found: dict[int, str | None] = {}
            for letters, style, kind, inline, words, value in cells:
                if letters not in self.columns:
                    self.columns[letters] = _col_index(letters)
                if coded:
                    words, value = (_ENTITY.sub(lambda m: _ENTITIES[m[0]], x) for x in (words, value))
                if kind == "inlineStr" and inline:
                    found[self.columns[letters]] = _unescape(words)
                else:
                    self.kind, self.style, self.filled = kind or "n", style, False
                    found[self.columns[letters]] = self._value(words or value)
            yield int(row[1]), [found.get(i) for i in range(max(found) + 1)]

    def _start(self, tag: str, given: dict[str, str]) -> None:
        if tag == _T or tag == _V:
            self.parser.CharacterDataHandler = self.parts.append
        elif tag == _C:
            self.kind, self.style, self.place = given.get("t", "n"), given.get("s"), given.get("r", "")
            self.parts, self.filled = [], False
        elif tag == _IS:
            self.filled = True
        elif tag == _ROW:
            self.number, self.cells = int(given["r"]), {}

    def _end(self, tag: str) -> None:
        if tag == _T or tag == _V:
            self.parser.CharacterDataHandler = None
        elif tag == _C and self.cells is not None:
            letters = self.place.rstrip("0123456789")
            if letters not in self.columns and letters:
                self.columns[letters] = _col_index(letters)
            self.cells[self.columns[letters] if letters else len(self.cells)] = self._value("".join(self.parts))
        elif tag == _ROW:
            width = max(self.cells) + 1 if self.cells else 0
            self.done.append((self.number, [self.cells.get(i) for i in range(width)]))
            self.cells = None

    def _value(self, raw: str) -> str | None:
        if self.kind == "inlineStr":
            return _unescape(raw) if self.filled else None
        if not raw:
            return None
        if self.kind == "s":
            return self.shared[int(raw)]
        if self.kind == "b":
            return "TRUE" if raw == "1" else "FALSE"
        if self.kind != "n" or self.style not in self.dates:
            return raw
        if raw not in self.days:
            if len(self.days) > 50_000:
                self.days.clear()
            self.days[raw] = _iso(raw, self.first_day)
        return self.days[raw]


def _trim_trailing(values: list) -> list:
    """Drop trailing empty cells. A cell holding empty text stays '' so that
    text round-trips exactly; only an absent cell is NULL."""
    out = list(values)
    while out and out[-1] is None:
        out.pop()
    return out


_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml."
_FRAME = {
    "[Content_Types].xml": (
        f'{_HEAD}<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPES}sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_TYPES}styles+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_TYPES}worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'{_HEAD}<Relationships xmlns="{_NS["pr"]}">'
        f'<Relationship Id="rId1" Type="{_NS["r"]}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'{_HEAD}<Relationships xmlns="{_NS["pr"]}">'
        f'<Relationship Id="rId1" Type="{_NS["r"]}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_NS["r"]}/styles" Target="styles.xml"/></Relationships>'
    ),
    # Style 1 shows a number as a date.
    "xl/styles.xml": (
        f'{_HEAD}<styleSheet xmlns="{_NS["m"]}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}
_DAY = re.compile(r"\d{4}-\d\d-\d\d")
# Sheets count days from here. They take 1900 for a leap year, so earlier dates than March 1900 stay text.
_FIRST_DAY = dt.date(1899, 12, 30)


class SheetWriter:
    """Streams rows into a one-sheet workbook. Cells are text, None for an empty one; ISO
    dates in the columns ``dates`` (from 0) become date cells. Strings are inline, spaces preserved."""

    def __init__(self, out: BinaryIO, sheet_name: str, dates: Iterable[int] = ()) -> None:
        self.dates = frozenset(dates)
        # Stronger compression takes several times as long as all the rest, for files little smaller.
        self.book = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        self.letters: list[str] = []
        self.waiting: list[str] = []
        name = escape(sheet_name, {'"': "&quot;"})
        frame = _FRAME | {"xl/workbook.xml": (
            f'{_HEAD}<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
            f'<sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>')}
        for part, content in frame.items():
            self.book.writestr(part, content)
        self.sheet = self.book.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(f'{_HEAD}<worksheet xmlns="{_NS["m"]}"><sheetData>'.encode())

    def _cell(self, column: int, row: int, value: object) -> str:
        place, text = f"{self.letters[column]}{row}", str(value)
        if column in self.dates and _DAY.fullmatch(text) and text >= "1900-03-01":
            return f'<c r="{place}" s="1"><v>{(dt.date.fromisoformat(text) - _FIRST_DAY).days}</v></c>'
        if not text.isprintable() or "&" in text or "<" in text or ">" in text or "_x" in text:
            text = escape(_ESCAPED.sub(lambda m: f"_x{ord(m[0]):04X}_", text), {"\r": "&#13;"})
        return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    def row(self, number: int, values: Sequence) -> None:
        self.letters += map(_col_letters, range(len(self.letters), len(values)))
        cells = "".join([self._cell(i, number, v) for i, v in enumerate(values) if v is not None])
        self.waiting.append(f'<row r="{number}">{cells}</row>')
        if len(self.waiting) >= 100:
            self._write_rows()

    def _write_rows(self) -> None:
        self.sheet.write("".join(self.waiting).encode("utf-8", "surrogatepass"))
        self.waiting.clear()

    def close(self) -> None:
        self._write_rows()
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.book.close()


def encode_workbook(sheet_name: str, rows: Iterable[tuple[int, Sequence]]) -> bytes:
    """A small workbook as bytes; ``rows`` are ``(row_number, values)``."""
    out = io.BytesIO()
    book = SheetWriter(out, sheet_name)
    for number, values in rows:
        book.row(number, values)
    book.close()
    return out.getvalue()


def sheet_name_of(file: BinaryIO) -> str:
    with zipfile.ZipFile(file) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        return wb.find("m:sheets/m:sheet", _NS).get("name")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path in it."""
    scheme, mark, rest = path.partition("://")
    if mark and scheme != "file":
        return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))


def _open(path: str) -> BinaryIO:
    """A file to read from any place, inside the task that decodes it."""
    store, name = _store(path)
    return store.open_input_file(name)


# ------------------------------------------------------------------ source
WORKBOOK_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (p for b in batches for p in b["path"].to_pylist()):
        rows = ((r, _trim_trailing(cells)) for r, cells in decode_first_sheet(_open(path)))
        name, texts = path.rsplit("/", 1)[-1], pa.list_(pa.string())
        headers = pa.array([next(rows, (1, []))[1]], texts)
        while some := list(islice(rows, 5000)):
            numbers, cells = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(name, len(some)), pa.array(numbers, pa.int64()), headers.take(pa.repeat(0, len(some))), pa.array(cells, texts)],
                names=WORKBOOK_ROWS.names)


def _one_each(paths: DataFrame) -> DataFrame:
    """File names dealt one to a task. Dealt in turn, some tasks would get several and others none."""
    return paths.repartitionByRange(max(paths.count(), 1), "path")


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``: file name,
    sheet row number, the header row and the row's cells, all as text (absent
    cells NULL, trailing ones dropped). The header row itself is not a row.

    Only the file paths are listed (the ``binaryFile`` content column is not
    read) and spread one per task; each task reads and decodes its own file,
    so no workbook bytes are shuffled or pass through the Spark driver.
    """
    paths = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    return _one_each(paths).mapInArrow(_decode_files, WORKBOOK_ROWS)


def read_workbook_headers(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """File name, sheet name and header row of every workbook under ``path``."""
    schema = "source_file string, sheet_name string, headers array<string>"

    def heads(batches):
        for pdf in batches:
            rows = []
            for p in pdf["path"]:
                first = next(decode_first_sheet(_open(p)), (1, []))
                rows.append((p.rsplit("/", 1)[-1], sheet_name_of(_open(p)), _trim_trailing(first[1])))
            yield pd.DataFrame(rows, columns=["source_file", "sheet_name", "headers"])

    paths = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    return paths.mapInPandas(heads, schema)


# ------------------------------------------------------------------ sinks
def upload_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``read_workbooks`` output into the upload register
    (``source_file``, ``headers``) and the upload rows
    (``source_file``, ``row_no``, ``cells``) the ingest pipeline reads."""
    files = rows.groupBy("source_file").agg(F.first("headers").alias("headers"))
    return files, rows.select("source_file", "row_no", "cells")


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Files that a task completed, each with the name it is to get."""

    files: list[tuple[str, str]]


class WorkbookSink(DataSource):
    """``df.write.format("workbooks")`` writes a workbook for each value of ``file``.

    Columns: ``file``, ``sheet_name``, ``row_no``, ``headers`` and ``cells``. Rows of a
    file lie in one partition, in order of ``row_no``. The option ``dates`` lists
    the columns (from 0) that hold dates.
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _WorkbookWriter(self.options["path"], [int(i) for i in self.options.get("dates", "").split(",") if i])


def _sheet_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """File, row number and cells of every row, and where its sheet name and headers are, which only a file's first row needs."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            some = batch.slice(start, 1000)
            cells = some["cells"]
            # All cells at once: lists of a few texts each take several times as long.
            texts = cells.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(cells), 0)).tolist()
            rows = zip(some["file"].to_pylist(), some["row_no"].to_pylist(), [0, *ends], ends)
            yield from ((file, number, texts[a:b], some, i) for i, (file, number, a, b) in enumerate(rows))


class _WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, path: str, dates: list[int]) -> None:
        self.path, self.dates = path.rstrip("/"), dates

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        done: list[tuple[str, str]] = []
        current = out = book = None
        try:
            for file, number, cells, batch, i in _sheet_rows(iterator):
                if file != current:
                    if book:
                        book.close()
                        out.close()
                    current = file
                    done.append((f"{folder}/.{uuid.uuid4().hex}", f"{folder}/{current}"))
                    out = store.open_output_stream(done[-1][0])
                    book = SheetWriter(out, batch["sheet_name"][i].as_py() or "Planilha1", self.dates)
                    book.row(1, batch["headers"][i].as_py() or [])
                if number is not None:
                    book.row(number, cells)
            if book:
                book.close()
                out.close()
        except BaseException:
            self._remove([part for part, _ in done])
            raise
        return WrittenFiles(done)

    def _remove(self, names: list[str]) -> None:
        store, _ = _store(self.path)
        for info in store.get_file_info(names):
            if info.type != fs.FileType.NotFound:
                store.delete_file(info.path)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, _ = _store(self.path)
        for part, name in (f for m in messages if m for f in m.files):
            store.move(part, name)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        self._remove([part for m in messages if m for part, _ in m.files])


def write_sheet_rows(rows: DataFrame, out_dir: str, dates: Sequence[int] = ()) -> DataFrame:
    """Write one workbook per ``file`` from rows
    ``(file, sheet_name, row_no, headers, cells)``: the header list in sheet
    row 1 and each row's cells at its ``row_no``. A file whose only row has a
    NULL ``row_no`` gets the header row alone. Columns in ``dates`` (from 0) get date
    cells. Returns one manifest row per file.
    """
    rows = rows.select("file", "sheet_name", "row_no", "headers", "cells")
    rows.sparkSession.dataSource.register(WorkbookSink)
    ordered = rows.repartition("file").sortWithinPartitions("file", F.asc_nulls_last("row_no"))
    ordered.write.format("workbooks").mode("append").option("dates", ",".join(map(str, dates))).save(out_dir)
    return rows.groupBy("file").agg(
        F.coalesce(F.first("sheet_name"), F.lit("Planilha1")).alias("sheet_name"),
        F.coalesce(F.min("row_no"), F.lit(1)).alias("first_pos"), F.count("row_no").alias("rows"))


def export_workbooks(
    df: DataFrame,
    out_dir: str,
    order: Sequence,
    file_prefix: str,
    sheet_name: str = "Planilha1",
    rows_per_file: int = SHEET_ROW_LIMIT - 1,
    by: str | None = None,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Export ``df`` in ``order`` to workbooks of at most ``rows_per_file`` data
    rows each (default: what one sheet holds), named
    ``<file_prefix>_<part>.xlsx``. With ``by``, each value of that column gets its own
    files, ``<file_prefix>_<value>_<part>.xlsx``. ``headers`` gives columns other names.

    Dates become date cells, other values text (timestamps to the second).
    Returns the manifest: file, sheet_name, first_pos, rows; no rows for an empty ``df``.
    """
    fields = [f for f in df.schema.fields if f.name != by]
    cells = [F.date_format(f.name, "yyyy-MM-dd HH:mm:ss") if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
             else F.col(f.name).cast("string") for f in fields]
    numbered = number_rows(df, order, [by] if by else [], name="__pos")
    part = F.floor((F.col("__pos") - 1) / rows_per_file)
    stem = F.concat_ws("_", F.lit(file_prefix), *([F.col(by)] if by else []))
    staged = numbered.select(
        F.format_string("%s_%04d.xlsx", stem, part + 1).alias("file"), F.lit(sheet_name).alias("sheet_name"),
        (F.col("__pos") - part * rows_per_file + 1).alias("row_no"), F.array(*[F.lit((headers or {}).get(f.name, f.name)) for f in fields]).alias("headers"),
        F.array(*cells).alias("cells"), "__pos")
    write_sheet_rows(staged, out_dir, [i for i, f in enumerate(fields) if isinstance(f.dataType, T.DateType)])
    return staged.groupBy("file").agg(F.first("sheet_name").alias("sheet_name"), F.min("__pos").alias("first_pos"), F.count("*").alias("rows"))


def write_header_only(spark: SparkSession, out_dir: str, file_prefix: str, columns: Sequence[str], sheet_name: str) -> DataFrame:
    """The header-only workbook written when an export has no rows, and its manifest."""
    row = (f"{file_prefix}_0001.xlsx", sheet_name, None, list(columns), None)
    schema = "file string, sheet_name string, row_no long, headers array<string>, cells array<string>"
    return write_sheet_rows(spark.createDataFrame([row], schema), out_dir)
