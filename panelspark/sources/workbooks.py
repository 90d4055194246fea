"""Reading one sheet from many XLSX workbooks as a Spark job.

Workbooks are listed and loaded with the ``binaryFile`` source; each
workbook is decoded in one task by ``mapInPandas`` (a workbook is a zip
archive and cannot be split), so a folder of workbooks is read in parallel,
one file per task.  Decoding uses only the standard library: the workbook
part maps sheet names to worksheet parts, shared strings are resolved, and
cells are placed by their references, so sparse rows keep their columns.

A fixed number of banner rows precedes the header row; header names are
matched to the declared schema without regard to case or surrounding
spaces.  Empty cells and 'nan' text become NULL.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    for s in wb.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(f"{_REL}id")]
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet!r} not found")


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of a sheet as lists of cell texts, by row number (row 1 first)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        root = ET.fromstring(zf.read(_sheet_part(zf, sheet)))
    rows: dict[int, dict[int, str | None]] = {}
    for row in root.iter(f"{_MAIN}row"):
        r_index = int(row.get("r")) if row.get("r") else len(rows) + 1
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(f"{_MAIN}c")):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                value = _text(node) if node is not None else None
            elif v is not None:
                value = v.text
            else:
                value = None
            cells[col] = value
        rows[r_index] = cells
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(1, max(rows) + 1)]


def _convert(value: str | None, dtype: T.DataType):
    if value is None:
        return None
    text = value.strip()
    if text == "" or text.lower() == "nan":
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        number = float(text)
        if math.isnan(number):
            return None
        if number != int(number):
            raise ValueError(f"fractional value {text!r} in an integer column")
        return int(number)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    return value


def _decoder(sheet: str, skip_rows: int, schema: T.StructType):
    names = schema.fieldNames()

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)[skip_rows:]
                if not rows:
                    continue
                header = [(h or "").strip().lower() for h in rows[0]]
                positions = {}
                for f in schema.fields:
                    if f.name.lower() not in header:
                        raise ValueError(f"{path}: column {f.name!r} missing from the header")
                    positions[f.name] = header.index(f.name.lower())
                out = []
                for r in rows[1:]:
                    if all(v is None or str(v).strip() == "" for v in r):
                        continue
                    out.append([_convert(r[positions[f.name]] if positions[f.name] < len(r) else None, f.dataType)
                                for f in schema.fields])
                frame = pd.DataFrame(out, columns=names)
                for f in schema.fields:
                    if isinstance(f.dataType, (T.LongType, T.IntegerType)):
                        frame[f.name] = frame[f.name].astype("Int64")
                yield frame
    return decode


def read_workbooks(spark: SparkSession, path_glob: str, sheet: str, skip_rows: int,
                   schema: T.StructType) -> DataFrame:
    """Read sheet ``sheet`` of every workbook matching ``path_glob`` into one
    typed table, skipping ``skip_rows`` banner rows before the header."""
    # Files are never split (a zip archive is decoded as a whole); Spark packs
    # small workbooks into the same task and spreads the rest over tasks.
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(_decoder(sheet, skip_rows, schema), schema)
