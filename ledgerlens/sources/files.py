"""Reading uploaded register files (comma-separated text and workbooks).

Text files go through Spark's own reader, records with line breaks included.
Workbooks are decoded on executors, one file per input row, from their XML
parts with the standard library: the first sheet, shared and inline strings,
sparse cells, and date-styled numbers as ISO dates. Every cell stays text
exactly as written; nothing is inferred, trimmed or treated as missing.

Each file is decoded once, into a table of records from which the files and
their lines are read. Every file is reported: an empty one, and one that is
neither text nor a workbook, has an error and no lines, and stops no other.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, fresh_dir

RECORDS = "path string, n_bytes long, position long, cells array<string>, error string"
# Lines of a sheet that are held at once.
SHEET_LINES = 10_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dy]", code)) or bool(re.search(r"m{3,}", code))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _serial_to_date(v: str) -> str:
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(v) * 86400))
    return str(moment.date() if moment.time() == dt.time() else moment)


def _workbook_lines(data: bytes) -> Iterator[list[str]]:
    """The lines of the first sheet, read row by row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        with z.open(_first_sheet(z)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag == f"{{{_NS['m']}}}row":
                    yield _cells(row, strings, dates)
                    row.clear()


def _cells(row: ElementTree.Element, strings: list[str], dates: set[int]) -> list[str]:
    cells: dict[int, str] = {}
    for i, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        idx = _col_index(ref) if ref else (max(cells) + 1 if cells else i)
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "inlineStr":
            text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        elif v is None:
            text = ""
        elif kind == "s":
            text = strings[int(v.text)]
        elif kind == "b":
            text = "TRUE" if v.text == "1" else "FALSE"
        elif kind in (None, "n") and c.get("s") is not None and int(c.get("s")) in dates:
            text = _serial_to_date(v.text)
        else:
            text = v.text or ""
        cells[idx] = text
    return [cells.get(k, "") for k in range(max(cells) + 1 if cells else 0)]


def _decode_workbooks(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            start = 0
            try:
                lines = _workbook_lines(bytes(content))
                while part := list(islice(lines, SHEET_LINES)) or [[]] * (start == 0):
                    yield _records(path, content, start, part, None)
                    start += len(part)
            except Exception as e:  # one bad file never stops the others
                yield _records(path, content, start, [[]], f"{type(e).__name__}: {e}")


def _records(path: str, content: bytes, start: int, lines: list[list[str]], error: str | None) -> pd.DataFrame:
    return pd.DataFrame({"path": path, "n_bytes": len(content), "position": range(start, start + len(lines)),
                         "cells": lines, "error": error})


def _workbook_records(spark: SparkSession, source: str | list[str]) -> DataFrame:
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).filter(~_is_text())
    return raw.select(F.col("_metadata.file_path").alias("path"), "content").mapInPandas(_decode_workbooks, RECORDS)


def _is_text():
    return F.lower("_metadata.file_name").endswith(".csv")


def _no_text(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """(path, n_bytes) of the files named as text that hold something else."""
    lines = spark.read.option("recursiveFileLookup", True).text(source).filter(_is_text())
    return lines.filter(~F.is_valid_utf8("value") | F.contains("value", F.lit("\0"))).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("n_bytes")).distinct()


def _text_records(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Records of the text files, each with as many cells as its file has headers.

    The reader needs a fixed number of columns. A first pass counts the columns
    of every header, the second reads as many as the widest one has. Records of
    a file are numbered in order, as a file with line breaks in cells is never
    split.
    """
    def read(columns: list[str]) -> DataFrame:
        schema = ", ".join(f"{c} string" for c in columns)
        return (spark.read.schema(schema).options(multiLine=True, escape='"', recursiveFileLookup=True,
                                                  columnNameOfCorruptRecord="record")
                .csv(source).filter(_is_text())
                .select(*columns, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("n_bytes"),
                        F.monotonically_increasing_id().alias("position")))

    # A record with more cells than columns is also given as written, one with a single cell is not.
    unquoted = F.regexp_replace("record", r'(^|,)"(?:[^"]|"")*+"', "$1")
    single = F.col("record").isNull() & (F.col("cell").isNull() | (F.col("cell") != ""))
    n = F.when(single, 1).otherwise(F.size(F.split(F.coalesce(unquoted, F.lit("")), ",", -1)))
    bad = _no_text(spark, source)
    widths = read(["cell", "record"]).select("path", "position", n.alias("n")).groupBy("path").agg(
        F.min_by("n", "position").alias("n_headers")).join(bad, "path", "left_anti").checkpoint()
    widest = widths.agg(F.max("n_headers")).first()[0] or 1
    columns = [f"c{i}" for i in range(widest)]
    cells = F.array(*[F.coalesce(c, F.lit("")) for c in columns])
    no_error = F.lit(None).cast("string")
    return read(columns).join(widths, "path").select(
        "path", "n_bytes", "position", F.slice(cells, 1, F.col("n_headers")).alias("cells"), no_error.alias("error")
    ).unionByName(bad.select("path", "n_bytes", F.lit(0).alias("position"), F.array().cast("array<string>").alias("cells"),
                             F.lit("not text in UTF-8").alias("error")))


def listed_files(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """(path) of every file under ``source``, the empty ones too, which Spark lists but never reads."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).inputFiles()
    # Without a host, a listing writes file:///a and a reader file:/a.
    return spark.createDataFrame([(f.replace(":///", ":/", 1),) for f in files], "path string")


def read_register_files(spark: SparkSession, source: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of the text files and workbooks under the folder ``source``, or of a list of files.

    A name ending in '.csv', in any case, is text, all others are workbooks.

    ``files``: path, n_bytes, headers, n_lines, error (null when the file
    decoded), with one row for every file, empty and unreadable ones included.
    ``lines``: path, line_no (1-based data line), cells (one text per header,
    '' where the line has none).
    """
    ensure_checkpoint_dir(spark)
    stage = fresh_dir(spark, "upload-records")
    _text_records(spark, source).unionByName(_workbook_records(spark, source)).write.parquet(stage)
    records = spark.read.parquet(stage)
    decoded = records.groupBy("path").agg(
        F.max("n_bytes").alias("n_bytes"), F.min_by("cells", "position").alias("headers"),
        (F.count(F.lit(1)) - 1).alias("n_lines"), F.max("error").alias("error"), F.min("position").alias("start"))
    empty = F.col("start").isNull()
    failed = empty | F.col("error").isNotNull()
    files = listed_files(spark, source).join(decoded, "path", "left").select(
        "path", F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        F.when(failed, F.array().cast("array<string>")).otherwise(F.col("headers")).alias("headers"),
        F.when(failed, 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.when(empty, "file is empty").otherwise(F.col("error")).alias("error"))
    lines = records.join(decoded.filter("error is null").select("path", "headers", "start"), "path").filter(
        "position > start").select(
        "path", (F.col("position") - F.col("start")).alias("line_no"),
        F.transform("headers", lambda h, i: F.coalesce(F.try_element_at("cells", i + 1), F.lit(""))).alias("cells"))
    return files, lines
