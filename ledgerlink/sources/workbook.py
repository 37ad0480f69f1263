"""Spreadsheet workbooks (.xlsx) read as rows of text, decoded on the executors.

A workbook is a zip archive and cannot be split, so each file is decoded by one task;
files are spread over the cluster.  The first sheet is read once, row by row, and only the
workbook's table of shared strings is held whole.  Every cell becomes text; cells with a
date number format become ``yyyy/MM/dd``.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.session import stage

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

_MAIN = f"{{{_NS['m']}}}"
#: Sheet rows passed on at once.
BATCH_ROWS = 2000
ROW_SCHEMA = "file_name string, row_no long, cells map<string, string>"


@lru_cache(maxsize=20_000)
def _col_number(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _elements(z: zipfile.ZipFile, member: str, tag: str) -> Iterator[ET.Element]:
    """The member's elements of a kind, one after another; those passed are dropped."""
    with z.open(member) as f:
        parent = None
        for event, element in ET.iterparse(f, ("start", "end")):
            if element.tag == _MAIN + tag:
                if event == "end":
                    yield element
                    parent.clear()
            elif event == "start" and element.tag in (_MAIN + "sheetData", _MAIN + "sst"):
                parent = element


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return ["".join(t.text or "" for t in si.findall(f"{_MAIN}t") + si.findall(f"{_MAIN}r/{_MAIN}t")) for si in _elements(z, "xl/sharedStrings.xml", "si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dy]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _BUILTIN_DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def _number_text(v: str) -> str:
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 1e15 else v


@lru_cache(maxsize=100_000)
def _serial_date(v: str) -> str:
    day = _dt.date(1899, 12, 30) + _dt.timedelta(days=int(float(v)))
    return day.strftime("%Y/%m/%d")


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """Rows of the first sheet that hold cells: their number and (column, text) of each cell, in order.

    Cells are found by their full tag, not by a path: a sheet has millions of them.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        cell, value, inline = f"{_MAIN}c", f"{_MAIN}v", f"{_MAIN}t"
        r = 0
        for row in _elements(z, _first_sheet_path(z), "row"):
            r, column, cells = int(row.get("r", r + 1)), 0, []
            for c in row.findall(cell):
                kind, place = c.get("t", "n"), c.get("r")
                column = _col_number(place.rstrip("0123456789")) if place else column + 1
                if kind == "inlineStr":
                    cells.append((column, "".join(t.text or "" for t in c.iter(inline))))
                    continue
                v = c.findtext(value)
                if not v:
                    text = ""
                elif kind == "s":
                    text = strings[int(v)]
                elif kind == "b":
                    text = "TRUE" if v == "1" else "FALSE"
                elif kind in ("str", "e"):
                    text = v
                elif int(c.get("s", "0")) in dates:
                    text = _serial_date(v)
                else:
                    text = _number_text(v)
                cells.append((column, text))
            if cells:
                yield r, cells


def decode_workbook(name: str, content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Cells of the first sheet as (file, row, column, text), in order."""
    return ((name, row, column, text) for row, cells in sheet_rows(content) for column, text in cells)


def _named_rows(content: bytes, header_row: int) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """The header row and all after it, each with its cells by header name.

    A name met again in the header becomes ``name.1``, ``name.2`` and so on; columns without a name are left out.
    """
    header: dict[int, str] = {}
    for row, cells in sheet_rows(content):
        if row == header_row:
            for column, text in cells:
                again = next(k for k in count() if (f"{text}.{k}" if k else text) not in header.values())
                if text:
                    header[column] = f"{text}.{again}" if again else text
            yield row, [(title, title) for title in header.values()]
        elif row > header_row:
            yield row, [(header[column], text) for column, text in cells if column in header]


def workbook_rows(files: DataFrame, skip_rows: int = 0) -> DataFrame:
    """``file_name, row_no, cells`` of workbooks given as ``path, content``: the header row, then the rows below it."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path = batch.column("path")[i].as_py()
                rows = _named_rows(batch.column("content")[i].as_py(), skip_rows + 1)
                while some := list(islice(rows, BATCH_ROWS)):
                    numbers, cells = zip(*some)
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(some), pa.string()), pa.array(numbers, pa.int64()),
                                                      pa.array(cells, pa.map_(pa.string(), pa.string()))], ["file_name", "row_no", "cells"])

    return files.select("path", "content").mapInArrow(decode, ROW_SCHEMA)


def workbook_table(files: DataFrame, skip_rows: int = 0) -> DataFrame:
    """Rows of each workbook's first sheet after ``skip_rows`` rows and the header row, all cells as text.

    Columns: ``file_name``, ``row_no`` and one column per header name; a missing cell is blank.  Files
    are decoded once: the rows are stored, and the names are then read from the stored headers.
    """
    rows = stage(workbook_rows(files, skip_rows), name="workbooks")
    titles = rows.where(F.col("row_no") == skip_rows + 1).select(F.posexplode(F.map_keys("cells")).alias("place", "name"))
    header = [r["name"] for r in titles.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]
    body = rows.where(F.col("row_no") > skip_rows + 1)
    return body.select("file_name", "row_no", *[F.coalesce(F.col("cells")[h], F.lit("")).alias(h) for h in header])


def read_workbooks(spark: SparkSession, path: str, skip_rows: int = 0, glob: str = "*.xlsx") -> DataFrame:
    """The rows of all workbooks under ``path``, see ``workbook_table``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return workbook_table(files, skip_rows)
