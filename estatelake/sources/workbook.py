"""Workbook (.xlsx) landing files, decoded by a Spark job.

A workbook is a zip archive and cannot be split, so parallelism is across
files: the binary-file source hands each task whole files and
``mapInPandas`` decodes the first sheet of each, streaming its rows out in
Arrow batches.  Cells come out as text exactly as stored (shared or inline
strings, the stored text of numbers and formulas); empty cells are NULL.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.columns import sanitize_names, suffix_repeated

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_BATCH_ROWS = 10000
_CELLS_SCHEMA = "path string, sheet_row long, cells array<string>"


class WorkbookHeaderError(ValueError):
    """Workbooks below one landing path disagree on their header."""


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _text(el: ET.Element) -> str:
    # A plain text element or rich-text runs; phonetic hints are not text.
    parts = el.findall(f"{_MAIN}t") + el.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(t.text or "" for t in parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in ET.iterparse(f):
            if el.tag == f"{_MAIN}si":
                out.append(_text(el))
                el.clear()
    return out


def _column(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + ord(ch.upper()) - 64
    return n - 1


def _cell_text(c: ET.Element, strings: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        inline = c.find(f"{_MAIN}is")
        return _text(inline) if inline is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def sheet_rows(data: bytes, limit: int | None = None) -> Iterator[list[str | None]]:
    """Rows of the first sheet of a workbook, each a list of cell texts."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet(z)) as f:
            emitted = 0
            for _, el in ET.iterparse(f):
                if el.tag != f"{_MAIN}row":
                    continue
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(el.iter(f"{_MAIN}c")):
                    ref = c.get("r")
                    cells[_column(ref) if ref else pos] = _cell_text(c, strings)
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                el.clear()
                emitted += 1
                if limit is not None and emitted >= limit:
                    return


def _decode(limit: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, numbers = [], []
                for i, row in enumerate(sheet_rows(bytes(content), limit)):
                    rows.append(row)
                    numbers.append(i)
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame({"path": path, "sheet_row": numbers, "cells": rows})
                        rows, numbers = [], []
                if rows:
                    yield pd.DataFrame({"path": path, "sheet_row": numbers, "cells": rows})
    return run


# The decoder depends only on the standard library and pandas, so it is
# shipped to the tasks with the job instead of being imported there by name;
# the executors then need no copy of this package to decode workbooks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.xlsx")
            .load(path).select("path", "content"))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """First-sheet rows of every workbook below ``path`` as text columns.

    The first row of each sheet is its header: blank names become
    ``_c<position>``, repeated names get their zero-based position appended,
    and names are sanitised (trimmed, spaces made '_').  All workbooks must
    share one header.  Only distinct headers (at most two: one, or a mismatch
    to report) reach the driver; the data rows stay distributed.
    """
    first_rows = _files(spark, path).mapInPandas(_decode(1), _CELLS_SCHEMA).select("cells").distinct()
    headers = {tuple(r.cells) for r in first_rows.limit(2).collect()}
    if not headers:
        raise FileNotFoundError(f"no workbooks below {path}")
    if len(headers) > 1:
        raise WorkbookHeaderError(f"workbooks below {path} have different headers: {[list(h) for h in headers]}")
    names = sanitize_names(suffix_repeated(list(next(iter(headers)))))
    rows = _files(spark, path).mapInPandas(_decode(None), _CELLS_SCHEMA).filter(F.col("sheet_row") > 0)
    return rows.select(*[F.try_element_at("cells", F.lit(i + 1)).alias(n) for i, n in enumerate(names)])
