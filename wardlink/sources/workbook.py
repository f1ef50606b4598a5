"""Reading pivot-style XLSX workbooks into rows with file, sheet and row number.

Files are listed and loaded by Spark (`binaryFile`). Python unpacks each workbook
on an executor, as a stream, and yields its bare cells: file, sheet, row, column and
text. Spark does the rest: it finds every column by its headers, puts the cells of a
row together and converts them. Columns may thus stand in any order.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.session import store

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_index(letters: str) -> int:
    """0-based column number of a cell reference's letters: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(item) -> str:
    """Text of a string item: its plain <t>, or its rich-text runs' <t>; phonetic runs are left out."""
    parts = []
    for child in item:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    out = []
    with zf.open(path) as f:
        for _, el in ET.iterparse(f, events=("end",)):
            if el.tag == f"{_MAIN}si":
                out.append(_text(el))
                el.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """[(sheet name, part path)] in workbook order, and the shared strings part path."""
    rels = {}
    shared = None
    with zf.open("xl/_rels/workbook.xml.rels") as f:
        for rel in ET.parse(f).getroot().iter(f"{_PKG}Relationship"):
            target = rel.get("Target")
            full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            rels[rel.get("Id")] = full
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = full
    if shared is None and "xl/sharedStrings.xml" in zf.namelist():
        shared = "xl/sharedStrings.xml"
    with zf.open("xl/workbook.xml") as f:
        root = ET.parse(f).getroot()
    sheets = [(s.get("name"), rels[s.get(f"{_REL}id")]) for s in root.iter(f"{_MAIN}sheet")]
    return sheets, shared


def iter_sheet_rows(data: bytes, every_sheet: bool = True) -> Iterator[tuple[str, int, dict[int, str | None]]]:
    """(sheet name, 1-based row number, {column: cell text}) for every stored row of every sheet, or of the first."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        sheets, shared_path = _sheets(zf)
        shared = _shared_strings(zf, shared_path)
        for name, part in sheets if every_sheet else sheets[:1]:
            with zf.open(part) as f:
                for _, el in ET.iterparse(f, events=("end",)):
                    if el.tag != f"{_MAIN}row":
                        continue
                    cells: dict[int, str | None] = {}
                    next_col = 0
                    for c in el.iter(f"{_MAIN}c"):
                        ref = c.get("r")
                        col = column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
                        next_col = col + 1
                        kind = c.get("t")
                        if kind == "inlineStr":
                            is_ = c.find(f"{_MAIN}is")
                            value = _text(is_) if is_ is not None else None
                        else:
                            v = c.find(f"{_MAIN}v")
                            value = v.text if v is not None else None
                            if kind == "s" and value is not None:
                                value = shared[int(value)]
                        cells[col] = value
                    yield name, int(el.get("r")), cells
                    el.clear()


CELLS = "path string, sheet string, row long, col long, text string"


def read_cells(spark: SparkSession, root: str, every_sheet: bool = False, glob: str = "*.xlsx") -> DataFrame:
    """Every stored cell of the workbooks under `root`: path, sheet, row (from 1), col (from 0) and text.

    Each stored row also has a cell in column -1 without a text, so that blank rows
    are known too.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                cells = []
                for sheet, row, found in iter_sheet_rows(bytes(content), every_sheet):
                    cells += [(path, sheet, row, -1, None), *((path, sheet, row, col, text) for col, text in found.items() if text)]
                    if len(cells) >= 50_000:
                        yield pd.DataFrame(cells, columns=["path", "sheet", "row", "col", "text"])
                        cells = []
                yield pd.DataFrame(cells, columns=["path", "sheet", "row", "col", "text"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)
    return files.select("path", "content").mapInPandas(unpack, CELLS)


@dataclass(frozen=True)
class Field:
    """An output column: its name, the top header that it stands under, its place there (from 0) and its type."""

    name: str
    header: str
    place: int = 0
    type: str = "bigint"


def band(header: str, names: Sequence[str]) -> list[Field]:
    """The columns under one top header, in order."""
    return [Field(name, header, place) for place, name in enumerate(names)]


def find_columns(headers: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Which column of each sheet holds which field: path, sheet, col and name.

    `headers` has the cells of the header rows, top row first. A top header reaches
    over the columns to its right until the next one, as merged cells do.
    """
    sheet = ["path", "sheet"]
    top = F.max(F.when(F.col("row") == F.col("first"), F.trim("text")))
    columns = headers.withColumn("first", F.min("row").over(Window.partitionBy(*sheet))).where("col >= 0").groupBy(*sheet, "col").agg(top.alias("top"))
    columns = columns.withColumn("header", F.last("top", ignorenulls=True).over(Window.partitionBy(*sheet).orderBy("col")))
    columns = columns.withColumn("place", F.row_number().over(Window.partitionBy(*sheet, "header").orderBy("col")) - 1)
    known = F.create_map(*[F.lit(x) for f in fields for x in (f"{f.place} {f.header}", f.name)])
    return columns.select(*sheet, "col", F.try_element_at(known, F.concat_ws(" ", "place", "header")).alias("name")).where("name is not null")


def converted(text: Column, kind: str) -> Column:
    """Cell text as the field's type; error values such as #N/A are null in numeric columns."""
    if kind == "bigint":  # whole numbers may be stored as 20.0
        return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    return text.try_cast(kind)


def read_workbooks(spark: SparkSession, root: str, fields: Sequence[Field], skip_rows: int = 2, header_rows: int = 1, every_sheet: bool = False) -> DataFrame:
    """Read the first sheet of every workbook under `root` (recursively), or all sheets, into rows.

    After `skip_rows` title rows and `header_rows` header rows, each stored row gives
    source_file (its path below `root`), sheet, row_no (from 0 below the header) and the
    fields. Empty cells and fields without a column give null.
    """
    return rows_of(store(read_cells(spark, root, every_sheet), "workbook-cells"), root, fields, skip_rows, header_rows)


def rows_of(cells: DataFrame, root: str, fields: Sequence[Field], skip_rows: int = 2, header_rows: int = 1) -> DataFrame:
    """Put cells read from `root` together to rows, as `read_workbooks` returns them."""
    spark = cells.sparkSession
    headers = cells.where((F.col("row") > skip_rows) & (F.col("row") <= skip_rows + header_rows))
    named = cells.where(F.col("row") > skip_rows + header_rows).join(find_columns(headers, fields), ["path", "sheet", "col"], "left")
    values = [converted(F.max(F.when(F.col("name") == f.name, F.col("text"))), f.type).alias(f.name) for f in fields]
    rows = named.groupBy("path", "sheet", "row").agg(*values)

    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    folder = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/")
    # Listed files may spell the scheme with or without an empty authority.
    below = F.regexp_replace("path", r"^\w+:/*", "/")
    file = F.ltrim(F.expr("substring(below, {})".format(len(re.sub(r"^\w+:/*", "/", folder)) + 1)), F.lit("/"))
    rows = rows.withColumn("below", below).select(file.alias("source_file"), "sheet", (F.col("row") - skip_rows - header_rows - 1).alias("row_no"), *[f.name for f in fields])
    return rows


#: Top headers of the workbooks: labels, totals, and the groups of urban and rural bands.
PROVINCE, DISTRICT, WARD, TOTAL = (Field(name, name, type="string" if name != "total" else "bigint") for name in ("province", "district", "ward", "total"))
URBAN_TOTAL, RURAL_TOTAL = Field("urban_total", "Tổng thành thị"), Field("rural_total", "Tổng nông thôn")
URBAN, RURAL = "1. Thành thị", "2. Nông thôn"

POPULATION_FIELDS = [PROVINCE, DISTRICT, WARD, TOTAL, Field("urban", "urban"), Field("rural", "rural")]
AGES = [f"age{a:02d}" for a in range(0, 90, 5)]
AGE_FIELDS = [PROVINCE, DISTRICT, TOTAL, URBAN_TOTAL, *band(URBAN, [f"u_{a}" for a in AGES]), RURAL_TOTAL, *band(RURAL, [f"r_{a}" for a in AGES])]
SIZES = [f"size{n}" for n in range(1, 8)]
HOUSEHOLD_FIELDS = [PROVINCE, DISTRICT, WARD, TOTAL, URBAN_TOTAL, *band(URBAN, [f"u_{n}" for n in SIZES]), RURAL_TOTAL, *band(RURAL, [f"r_{n}" for n in SIZES])]


#: Fields, header rows and a header that only this kind of workbook has: its text and its row below the titles.
REPORTS = {"population": (POPULATION_FIELDS, 1, "urban", 1), "ages": (AGE_FIELDS, 2, "85+", 2), "households": (HOUSEHOLD_FIELDS, 2, "7+", 2)}


def read_mixed_workbooks(spark: SparkSession, root: str, skip_rows: int = 2) -> dict[str, DataFrame]:
    """Rows of each report from a folder that holds workbooks of all kinds, told apart by their headers.

    A workbook without a known header is left out.
    """
    cells = store(read_cells(spark, root), "workbook-cells")
    kinds = None
    for report, (_, _, text, row) in reversed(REPORTS.items()):
        found = F.max((F.col("row") == skip_rows + row) & (F.trim("text") == text))
        kinds = F.when(found, report) if kinds is None else F.when(found, report).otherwise(kinds)
    kinds = store(cells.where(F.col("row").between(skip_rows + 1, skip_rows + 2)).groupBy("path").agg(kinds.alias("report")), "workbook-kinds")
    return {
        report: rows_of(cells.join(kinds.where(F.col("report") == report).select("path"), "path"), root, fields, skip_rows, header_rows)
        for report, (fields, header_rows, _, _) in REPORTS.items()
    }


def read_population_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Ward population workbooks: two title rows, one header row."""
    return read_workbooks(spark, root, POPULATION_FIELDS)


def read_age_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """District age-band workbooks: two title rows, two header rows, bands under their group's header."""
    return read_workbooks(spark, root, AGE_FIELDS, header_rows=2)


def read_household_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Ward household-size workbooks: two title rows, two header rows, bands under their group's header."""
    return read_workbooks(spark, root, HOUSEHOLD_FIELDS, header_rows=2)
