"""Partner workbooks (.xlsx) read in parallel, one file per input row.

An .xlsx file is a zip archive of XML parts.  ``mapInPandas`` hands each task
a batch of files; the first sheet of each is read with the standard library
(``zipfile``, ``xml.etree``) and its rows after the header become partner
rows.  Parallelism is across files, and the output schema is declared, so
Spark never infers types from data.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Partner columns in bronze order; a workbook may lack some and add others.
PARTNER_FIELDS = ["nom_librairie", "adresse", "code_postal", "ville", "contact_nom", "contact_email",
                  "contact_telephone", "ca_annuel", "date_partenariat", "specialite"]

WORKBOOK_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    *[T.StructField(name, T.DoubleType() if name == "ca_annuel" else T.StringType()) for name in PARTNER_FIELDS],
])

_EXCEL_EPOCH = dt.date(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_value(c: ET.Element, shared: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """Rows of the first sheet: their number in the sheet, and the value of each cell by column, both from 1."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        root = ET.fromstring(z.read(_first_sheet_path(z)))
    number = 0
    for row in root.iter(f"{{{_NS['m']}}}row"):
        number = int(row.get("r") or number + 1)
        cells, column = {}, 0
        for cell in row.findall("m:c", _NS):
            column = _col_index(cell.get("r")) + 1 or column + 1
            cells[column] = _cell_value(cell, shared)
        yield number, cells


def read_first_sheet(content: bytes) -> list[list]:
    """Cell values of the first sheet as rows (lists indexed by column)."""
    return [[cells.get(k) for k in range(1, max(cells, default=0) + 1)] for _, cells in sheet_rows(content)]


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return str(value)


def _postal_code(value) -> str | None:
    """Postal codes are text; a number lost its leading zeros, which are restored."""
    if isinstance(value, float) and value.is_integer():
        return str(int(value)).zfill(5)
    return _text(value)


def _date_text(value) -> str | None:
    """Dates stay text in bronze; a day serial becomes ``yyyy-MM-dd``."""
    if isinstance(value, float):
        return (_EXCEL_EPOCH + dt.timedelta(days=int(value))).isoformat()
    return _text(value)


def _number(value) -> float | None:
    if value is None or value == "":
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


_CONVERT = {"code_postal": _postal_code, "date_partenariat": _date_text, "ca_annuel": _number}


def partner_rows(file_id: int, content: bytes) -> list[dict]:
    """Data rows of one workbook: every row after the header with a non-empty cell."""
    rows = read_first_sheet(content)
    if not rows:
        return []
    header = [(_text(h) or "").strip() for h in rows[0]]
    out = []
    for n, row in enumerate(rows[1:], start=1):
        if all(v is None or (isinstance(v, str) and v == "") for v in row):
            continue
        record = {"file_id": file_id, "row_no": n}
        for name in PARTNER_FIELDS:
            value = row[header.index(name)] if name in header and header.index(name) < len(row) else None
            record[name] = _CONVERT.get(name, _text)(value)
        out.append(record)
    return out


# What a file that is no workbook, or a broken one, raises.
UNREADABLE = (zipfile.BadZipFile, ET.ParseError, KeyError, IndexError, ValueError, EOFError, zlib.error, NotImplementedError, RuntimeError)


def _parsed(content: bytes | None, parse: Callable[[bytes], list]) -> list | None:
    """What ``parse`` finds in a workbook; None if it can't be read."""
    try:
        return parse(bytes(content or b""))
    except UNREADABLE:
        return None


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in WORKBOOK_ROWS.fields]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            records = _parsed(content, lambda c: partner_rows(int(file_id), c)) or []
            yield pd.DataFrame.from_records(records, columns=names).astype({"row_no": "int32", "file_id": "int64"})


def workbook_partner_rows(workbooks: DataFrame) -> DataFrame:
    """Partner rows of the first sheet of every workbook in ``workbooks``
    (columns ``file_id`` and ``content``), parsed in parallel across files.
    A file that is no readable workbook gives no rows."""
    return workbooks.select("file_id", "content").mapInPandas(_parse_batches, WORKBOOK_ROWS)


def unreadable_workbooks(workbooks: DataFrame) -> DataFrame:
    """file_id of every file that is no readable workbook."""

    @F.pandas_udf("boolean")
    def readable(contents: pd.Series) -> pd.Series:
        return contents.map(lambda c: _parsed(c, lambda content: list(sheet_rows(content))) is not None).astype(bool)

    return workbooks.select("file_id", readable("content").alias("readable")).filter("not readable").select("file_id")


# ------------------------------------------------------------------ all columns
def _filled(value: object) -> bool:
    return value is not None and value != ""


def _split_sheet(content: bytes) -> tuple[dict[int, str], list[tuple[int, dict[int, object]]]]:
    """Header texts by column, and the later rows with a non-empty cell; only non-empty cells are kept."""
    rows = [(number, {k: v for k, v in cells.items() if _filled(v)}) for number, cells in sheet_rows(content)]
    header = {k: _text(v) for k, v in rows[0][1].items()} if rows else {}
    return header, [row for row in rows[1:] if row[1]]


def _column_counts(content: bytes) -> list[tuple]:
    """column_name, data_rows, filled and numbers of each name in the header."""
    header, rows = _split_sheet(content)
    found = {name: [len(rows), 0, 0] for name in header.values()}
    for _, cells in rows:
        for column, value in cells.items():
            if column in header:
                counts = found[header[column]]
                counts[1] += 1
                counts[2] += isinstance(value, float)
    return [(name, *counts) for name, counts in found.items()]


def _extra_cells(content: bytes) -> list[tuple]:
    """row_no, column_no, nom_librairie, column_name, text_value and number_value of each cell beyond the known columns."""
    header, rows = _split_sheet(content)
    shop = next((k for k, name in header.items() if name == "nom_librairie"), None)
    return [(number, column, _text(cells.get(shop)), header.get(column), *((None, value) if isinstance(value, float) else (_text(value), None)))
            for number, cells in rows for column, value in sorted(cells.items()) if header.get(column) not in PARTNER_FIELDS]


def _by_file(workbooks: DataFrame, parse: Callable[[bytes], list[tuple]], schema: str) -> DataFrame:
    """What ``parse`` finds in each readable workbook, after its file_id."""
    kind = T.StructType.fromDDL(f"file_id long, {schema}")

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(kind)
        for batch in batches:
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = _parsed(content.as_py(), parse) or []
                columns = zip(*((file_id, *row) for row in found), strict=True) if found else [()] * len(types)
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, types, strict=True)], types.names)

    return workbooks.select("file_id", "content").mapInArrow(parse_files, kind)


def workbook_column_audit(workbooks: DataFrame) -> DataFrame:
    """For each column name in a header: how many workbooks have it, their data rows, and how many of its cells are filled
    and are numbers.  Names go by exact text; columns without one and unreadable files are left out."""
    counts = _by_file(workbooks, _column_counts, "column_name string, data_rows long, filled long, numbers long")
    return counts.groupBy("column_name").agg(F.count("*").alias("workbooks"), *[F.sum(c).alias(c) for c in ("data_rows", "filled", "numbers")])


def extra_cells(workbooks: DataFrame) -> DataFrame:
    """The non-empty data cells in columns beyond the known ones, as the sheets have them."""
    return _by_file(workbooks, _extra_cells, "row_no int, column_no int, nom_librairie string, column_name string, text_value string, number_value double")
