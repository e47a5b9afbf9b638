"""File sources: ranked snapshot file lists, workbook sheets, PDF documents and ZIP archives.

Files are listed and read with Spark's ``binaryFile`` source, so each file is
read by one task on some executor; decoding runs in ``mapInPandas`` with the
Python standard library.  A file that cannot be decoded yields a row with
its error instead of stopping the batch.
"""

from __future__ import annotations

import datetime as dt
import io
import pickle
import re
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from urllib.parse import urlparse
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# ---- file lists ---------------------------------------------------------------


def workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                   ranks: list[str] | dict[str, int] | None = None) -> DataFrame:
    """The files of a folder with their contents; those of its subfolders too if ``ranks`` names any there."""
    below = any("/" in name for name in ranks or ())
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(below).lower()).load(folder))


def list_snapshots(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                   ranks: list[str] | dict[str, int] | None = None, exclude: str | None = None) -> DataFrame:
    """Files of a folder with their rank; files of a higher rank are newer.

    ``ranks`` lists the names oldest first, or gives each its rank, which then
    may have gaps and ties; a name may have subfolders before it, and a file
    that is listed but missing is an error.  Without it files are ranked by
    modification time, then path.  ``exclude`` drops names containing it
    (earlier outputs written to the same folder)."""
    files = (workbook_files(spark, folder, glob, ranks)
             .select("path", "modificationTime", F.substring_index("path", "/", -1).alias("name")))
    if exclude:
        files = files.filter(~F.col("name").contains(exclude))
    if ranks:
        if not isinstance(ranks, dict):
            ranks = {name: i for i, name in enumerate(ranks, 1)}
        listed = spark.createDataFrame(list(ranks.items()), "place string, file_rank int")
        place = F.substring_index("path", urlparse(folder).path.rstrip("/") + "/", -1)
        ranked = files.withColumn("place", place).join(listed, "place")
        found = {r["place"] for r in ranked.select("place").collect()}
        missing = [n for n in ranks if n not in found]
        if missing:
            raise FileNotFoundError(f"listed snapshot files not found: {missing}")
        return ranked.select("path", "name", "modificationTime", "file_rank")
    w = Window.orderBy("modificationTime", "path")
    # The ranking window sees one row per file name, never file contents.
    ranked = files.withColumn("file_rank", F.row_number().over(w).cast("int"))
    if ranked.isEmpty():
        raise FileNotFoundError(f"no files match {glob} in {folder}")
    return ranked


# ---- workbooks -----------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_paths(zf: zipfile.ZipFile) -> dict[str, str]:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_REL_NS}Relationship")}
    out = {}
    for sheet in book.iter(f"{{{_NS['m']}}}sheet"):
        target = targets.get(sheet.get(f"{{{_NS['r']}}}id"), "")
        out[sheet.get("name")] = "xl/" + target.lstrip("/").removeprefix("xl/")
    return out


# Number formats that every workbook knows as dates or times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_NOT_DATE_CODES = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|General', re.I)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{{{_NS['m']}}}numFmt")}
    dates = _DATE_FORMATS - set(own) | {i for i, code in own.items() if re.search("[ymdhs]", _NOT_DATE_CODES.sub("", code), re.I)}
    cells = root.find("m:cellXfs", _NS)
    return {i for i, xf in enumerate(cells if cells is not None else []) if int(xf.get("numFmtId", 0)) in dates}


def _date_text(serial: str, first: dt.datetime) -> str:
    """yyyy-MM-dd, followed by the time if there is one."""
    moment = first + dt.timedelta(seconds=round(float(serial) * 86_400))
    return moment.strftime("%Y-%m-%d" if moment.time() == dt.time() else "%Y-%m-%d %H:%M:%S")


def _stored_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Number and cells of each row that the sheet holds, read one after another: a sheet may have any number of rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        paths = _sheet_paths(zf)
        if sheet not in paths:
            return
        strings, dates = _shared_strings(zf), _date_styles(zf)
        settings = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        first = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        with zf.open(paths[sheet]) as xml:
            for _, row in ElementTree.iterparse(xml):
                if row.tag != f"{{{_NS['m']}}}row":
                    continue
                cells = {}
                for c in row.findall("m:c", _NS):
                    col_letters, _ = _CELL_REF.match(c.get("r")).groups()
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        value = None if v is None else v.text
                        if kind == "s" and value is not None:
                            value = strings[int(value)]
                        elif kind in (None, "n") and value is not None and int(c.get("s", 0)) in dates:
                            value = _date_text(value, first)
                    cells[_column_index(col_letters)] = value
                yield int(row.get("r")), cells
                row.clear()


def _merged_rows(content: bytes, sheet: str) -> dict[int, dict[int, str | None]]:
    rows: dict[int, dict[int, str | None]] = {}
    for r, cells in _stored_rows(content, sheet):
        rows.setdefault(r, {}).update(cells)
    return rows


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Cell values of one sheet as text, row by row (values only, no formulas).

    Workbooks store dates as day numbers; cells shown as dates become ISO text.
    """
    rows = _merged_rows(content, sheet)
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(r, {}).get(i) for i in range(width)] for r in range(1, max(rows) + 1)]


def normalize_header(name: str | None) -> str | None:
    """Header text trimmed with inner white space collapsed; blank is no header."""
    if name is None:
        return None
    text = " ".join(str(name).split())
    return text or None


#: Rows of a sheet that leave Python together.
ROWS_AT_ONCE = 2000
WORKBOOK_CELLS_SCHEMA = "path string, sheet string, row_no long, cells map<string,string>, error string"


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        return list(_sheet_paths(zf))


def _error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


class _OutOfOrder(ValueError):
    """A row stands after one with a higher number."""


def _data_rows(stored: Iterable[tuple[int, dict[int, str | None]]],
               header_row: int) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Number and cells of each data row of a sheet, with those that the sheet leaves out."""
    columns, last = [], 0
    for r, cells in stored:
        if r <= last:
            raise _OutOfOrder(r)
        if r == header_row:
            headers = ((i, normalize_header(cells[i])) for i in sorted(cells))
            columns = [(i, h) for i, h in headers if h is not None]
        for left_out in range(max(last, header_row) + 1, r):
            yield left_out - header_row, {h: None for _, h in columns}
        if r > header_row:
            yield r - header_row, {h: cells.get(i) for i, h in columns}
        last = r


def _sheet_chunks(content: bytes, sheet: str, header_row: int) -> Iterator[list[tuple[int, dict[str, str | None]]]]:
    """The data rows of a sheet, some at a time, once all of it was read: a sheet with an error gives none.

    Until then they wait in a temporary file, so that a large sheet is never whole in memory.
    """
    with tempfile.TemporaryFile() as waiting:
        def keep(stored: Iterable[tuple[int, dict[int, str | None]]]) -> int:
            rows, chunks = _data_rows(stored, header_row), 0
            while chunk := list(islice(rows, ROWS_AT_ONCE)):
                pickle.dump(chunk, waiting)
                chunks += 1
            return chunks

        try:
            chunks = keep(_stored_rows(content, sheet))
        except _OutOfOrder:  # no common program writes such a sheet; it is sorted in memory
            waiting.seek(0)
            chunks = keep(sorted(_merged_rows(content, sheet).items()))
        waiting.seek(0)
        for _ in range(chunks):
            yield pickle.load(waiting)


def read_workbook_sheets(files: DataFrame, sheets: list[str] | None = None, header_row: int = 2) -> DataFrame:
    """Rows of every sheet of every workbook, or only of the named sheets:
    ``(path, sheet, row_no, cells, error)``, with ``cells`` keyed by the
    normalised header of the ``header_row``-th row.  Unnamed columns are
    dropped, and a missing or empty sheet gives no rows.  A sheet that cannot
    be read gives one error row and costs only itself; so does a whole file
    that is no workbook, with a NULL sheet."""
    def chunks(path: str, content: bytes) -> Iterator[list[tuple]]:
        try:
            names = [name for name in sheet_names(content) if sheets is None or name in sheets]
        except Exception as exc:  # one bad file must not stop the batch
            names = []
            yield [(path, None, None, None, _error(exc))]
        for sheet in names:
            try:
                for rows in _sheet_chunks(content, sheet, header_row):
                    yield [(path, sheet, i, cells, None) for i, cells in rows]
            except Exception as exc:  # nor one bad sheet the others of its file
                yield [(path, sheet, None, None, _error(exc))]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in chunks(path, content):
                    yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells", "error"])

    return files.select("path", "content").mapInPandas(decode, WORKBOOK_CELLS_SCHEMA)


def resolve_cells(cells: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Named columns from the cell maps: the first alias present in a row's
    headers, compared ignoring case and outer spaces."""
    lowered = cells.withColumn("_cells", F.map_from_entries(F.transform(
        F.map_entries("cells"), lambda e: F.struct(F.lower(F.trim(e["key"])), e["value"]))))
    cols = []
    for name, candidates in aliases.items():
        cols.append(F.coalesce(*[F.element_at("_cells", F.lit(c.lower().strip())) for c in candidates]).alias(name))
    return lowered.select(*[c for c in cells.columns if c != "cells"], *cols)


# ---- documents -------------------------------------------------------------------

DOCUMENT_SCHEMA = "path string, archive string, member_no int, text string, error string"

_STREAM = re.compile(rb"<<(.*?)>>\s*stream\r?\n(.*?)\r?\nendstream", re.S)
_TEXT_OPS = re.compile(rb"(\((?:\\.|[^\\)])*\)|<[0-9A-Fa-f\s]*>)\s*(Tj|'|\")|(\[(?:[^\]])*\])\s*TJ|(T\*|Td|TD|ET)")


def _literal(raw: bytes) -> bytes:
    out = bytearray()
    i = 1
    while i < len(raw) - 1:
        ch = raw[i]
        if ch == 0x5C:
            i += 1
            esc = raw[i]
            mapping = {ord("n"): 10, ord("r"): 13, ord("t"): 9, ord("b"): 8, ord("f"): 12}
            if esc in mapping:
                out.append(mapping[esc])
            elif 0x30 <= esc <= 0x37:
                digits = raw[i:i + 3]
                m = re.match(rb"[0-7]{1,3}", digits)
                out.append(int(m.group(0), 8) & 0xFF)
                i += len(m.group(0)) - 1
            else:
                out.append(esc)
        else:
            out.append(ch)
        i += 1
    return bytes(out)


def _decode_string(token: bytes) -> str:
    if token.startswith(b"<"):
        data = bytes.fromhex(re.sub(rb"\s", b"", token[1:-1]).decode())
    else:
        data = _literal(token)
    if data.startswith(b"\xfe\xff"):
        return data[2:].decode("utf-16-be")
    return data.decode("latin-1")


def pdf_pages(content: bytes) -> list[str]:
    """Text of each page content stream of a simple PDF (Flate or plain
    streams; ``Tj``, ``'``, ``"`` and ``TJ`` strings; line moves as newlines)."""
    if not content.startswith(b"%PDF"):
        raise ValueError("file is not a valid PDF")
    if re.search(rb"/Encrypt\b", content):
        raise ValueError("encrypted document")
    pages = []
    for head, body in _STREAM.findall(content):
        if b"/FlateDecode" in head:
            body = zlib.decompress(body)
        if b"BT" not in body:
            continue
        lines, current, shown = [], [], False
        for m in _TEXT_OPS.finditer(body):
            if m.group(1):
                if m.group(2) in (b"'", b'"') and shown:
                    lines.append("".join(current))
                    current = []
                current.append(_decode_string(m.group(1)))
                shown = True
            elif m.group(3):
                for tok in re.findall(rb"\((?:\\.|[^\\)])*\)|<[0-9A-Fa-f\s]*>", m.group(3)):
                    current.append(_decode_string(tok))
                shown = True
            elif m.group(4) in (b"T*", b"Td", b"TD"):
                # a move before any text only positions the first line
                if shown:
                    lines.append("".join(current))
                    current = []
            elif m.group(4) == b"ET":
                if current:
                    lines.append("".join(current))
                current, shown = [], False
        pages.append("\n".join(lines))
    if not pages:
        raise ValueError("empty page tree")
    return pages


def pdf_text(content: bytes) -> str:
    """Pages joined by newline."""
    return "\n".join(pdf_pages(content))


def read_documents(files: DataFrame, decoder: Callable[[bytes], str] = pdf_text, suffix: str = ".pdf") -> DataFrame:
    """One text per document: loose files and the ``suffix`` members of ZIP
    archives (``archive/member`` paths, members numbered from 1 in archive
    order).  Failures are kept as rows with NULL text and their error."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                data = bytes(content)
                if name.lower().endswith(".zip"):
                    try:
                        with zipfile.ZipFile(io.BytesIO(data)) as zf:
                            # Members keep their position among all entries of the archive.
                            for no, member in enumerate(zf.namelist(), start=1):
                                if not member.lower().endswith(suffix):
                                    continue
                                try:
                                    out.append((f"{name}/{member}", name, no, decoder(zf.read(member)), None))
                                except Exception as exc:  # a bad member is recorded, the rest go on
                                    out.append((f"{name}/{member}", name, no, None, str(exc)))
                    except Exception as exc:  # a corrupt archive is recorded and skipped
                        out.append((name, name, None, None, str(exc)))
                    continue
                try:
                    out.append((name, None, None, decoder(data), None))
                except Exception as exc:  # a bad file is recorded, the batch goes on
                    out.append((name, None, None, None, str(exc)))
            yield pd.DataFrame(out, columns=["path", "archive", "member_no", "text", "error"])

    return files.select("path", "content").mapInPandas(decode, DOCUMENT_SCHEMA)


def read_document_folder(spark: SparkSession, folder: str, suffix: str = ".pdf",
                         decoder: Callable[[bytes], str] = pdf_text) -> DataFrame:
    """All PDF files and ZIP archives of a folder, decoded."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .filter(F.lower("path").endswith(suffix) | F.lower("path").endswith(".zip")))
    return read_documents(files, decoder, suffix)
