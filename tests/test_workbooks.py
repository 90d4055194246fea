"""Workbook reader on hand-built workbooks: inline and rich-text strings,
sparse rows, banner rows and header matching."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from panelspark.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(path: str, sheet_xml: str, shared: str | None = None) -> None:
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                      f'<sheet name="Outra" sheetId="1" r:id="rId2"/>'
                                      f'<sheet name="Dados" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                                                 f'<Relationship Id="rId1" Target="/xl/worksheets/s2.xml"/>'
                                                 f'<Relationship Id="rId2" Target="worksheets/s1.xml"/></Relationships>')
        z.writestr("xl/worksheets/s1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/s2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')


SCHEMA = T.StructType([T.StructField("co_municipio", T.LongType()), T.StructField("tp_dependencia", T.StringType()),
                       T.StructField("perc", T.DoubleType())])


def test_reads_sparse_rows_and_shared_strings(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    # Made-up sheet: two banner rows, then a header with mixed case and spaces.
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Banner</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t> PERC </t></is></c></row>'
        '<row r="4"><c r="A4"><v>1200017</v></c><c r="B4" t="s"><v>2</v></c><c r="C4"><v>12.5</v></c></row>'
        '<row r="5"><c r="A5"><v>1200020.0</v></c><c r="C5"><v>7</v></c></row>'
        '<row r="6"><c r="B6" t="inlineStr"><is><r><t>Total</t></r><r><t xml:space="preserve"> </t></r></is></c></row>'
    )
    shared = '<si><t>CO_MUNICIPIO</t></si><si><t>TP_Dependencia</t></si><si><r><t>Púb</t></r><r><t>lica</t></r></si>'
    _workbook(os.path.join(folder, "a.xlsx"), rows, shared)
    _workbook(os.path.join(folder, "b.xlsx"),
              '<row r="1"/><row r="2"/><row r="3"><c r="A3" t="inlineStr"><is><t>co_municipio</t></is></c>'
              '<c r="B3" t="inlineStr"><is><t>tp_dependencia</t></is></c><c r="C3" t="inlineStr"><is><t>perc</t></is></c></row>'
              '<row r="4"><c r="A4"><v>5</v></c><c r="B4" t="inlineStr"><is><t>Municipal</t></is></c></row>')
    got = sorted(read_workbooks(spark, os.path.join(folder, "*.xlsx"), "Dados", 2, SCHEMA).collect(),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [
        (5, "Municipal", None), (1200017, "Pública", 12.5), (1200020, None, 7.0), (None, "Total ", None)]


def test_fractional_key_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    _workbook(os.path.join(folder, "c.xlsx"),
              '<row r="1"><c r="A1" t="inlineStr"><is><t>co_municipio</t></is></c>'
              '<c r="B1" t="inlineStr"><is><t>tp_dependencia</t></is></c><c r="C1" t="inlineStr"><is><t>perc</t></is></c></row>'
              '<row r="2"><c r="A2"><v>12.5</v></c></row>')
    with pytest.raises(Exception, match="fractional"):
        read_workbooks(spark, os.path.join(folder, "*.xlsx"), "Dados", 0, SCHEMA).collect()
