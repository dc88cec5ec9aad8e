"""Uploaded CSV and workbook files decode to the same cells."""

import zipfile

from ledgerlens.operators.mapping import upload_cells
from ledgerlens.sources.files import read_register_files

# A made-up purchase export with a quoted comma, a short line and a total line.
CSV = 'Date,Bill No,Party,Amount\n01.05.2024,INV-1,"Acme, Pvt",001\n02.05.2024,INV-2,Bolt\n,,Total,1180\n'


def _xlsx(path):
    """A minimal workbook holding the same table as CSV, with shared, inline and sparse cells."""
    shared = ["Date", "Bill No", "Party", "Amount", "01.05.2024", "INV-1", "Acme, Pvt", "02.05.2024", "INV-2",
              "Bolt", "Total"]
    si = "".join(f"<si><t>{s}</t></si>" for s in shared)
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>3</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="inlineStr"><is><t>INV-1</t></is></c>'
        '<c r="C2" t="s"><v>6</v></c><c r="D2" t="str"><v>001</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>7</v></c><c r="B3" t="s"><v>8</v></c><c r="C3" t="s"><v>9</v></c></row>'
        '<row r="4"><c r="C4" t="s"><v>10</v></c><c r="D4"><v>1180</v></c></row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{si}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')


def test_csv_and_workbook_give_the_same_cells(spark, tmp_path):
    (tmp_path / "purchase.CSV").write_text(CSV)
    _xlsx(tmp_path / "purchase.xlsx")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "empty.xlsx").write_text("")
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    (tmp_path / "junk.csv").write_bytes(b"a,b\n\x89\0\xff,2\n")
    files, lines = read_register_files(spark, str(tmp_path))
    f = {r.path.rsplit("/", 1)[1]: r for r in files.collect()}
    assert f["purchase.CSV"].headers == ["Date", "Bill No", "Party", "Amount"]
    assert f["purchase.xlsx"].headers == f["purchase.CSV"].headers
    assert f["purchase.CSV"].error is None and f["purchase.CSV"].n_lines == 3
    # Every other file is reported without lines.
    assert {n: r.error for n, r in f.items() if r.error} == {
        "empty.csv": "file is empty", "empty.xlsx": "file is empty", "broken.xlsx": "BadZipFile: File is not a zip file",
        "junk.csv": "not text in UTF-8"}
    assert all((r.headers, r.n_lines) == ([], 0) for r in f.values() if r.error)
    got = {}
    for r in lines.collect():
        got.setdefault(r.path.rsplit("/", 1)[1], []).append((r.line_no, r.cells))
    csv_lines = sorted(got["purchase.CSV"])
    assert csv_lines == [(1, ["01.05.2024", "INV-1", "Acme, Pvt", "001"]), (2, ["02.05.2024", "INV-2", "Bolt", ""]),
                         (3, ["", "", "Total", "1180"])]
    assert sorted(got["purchase.xlsx"]) == csv_lines
    assert set(got) == {"purchase.CSV", "purchase.xlsx"}


def test_decoded_files_feed_the_cell_table(spark, tmp_path):
    (tmp_path / "p.csv").write_text(CSV)
    files, lines = read_register_files(spark, str(tmp_path))
    from pyspark.sql import functions as F
    up_files = files.select(F.lit(1).cast("bigint").alias("file_id"), F.lit(5).cast("bigint").alias("audit_id"),
                            F.lit("purchase").alias("doc_type"), F.lit("p.csv").alias("file_name"), "headers")
    up_rows = lines.select(F.col("line_no").alias("row_id"), F.lit(1).cast("bigint").alias("file_id"), "line_no",
                           "cells")
    cells = upload_cells(up_files, up_rows)
    short = {r.column_name: r.value for r in cells.filter("line_no = 2").collect()}
    assert short == {"Date": "02.05.2024", "Bill No": "INV-2", "Party": "Bolt", "Amount": ""}


def test_text_keeps_every_character(spark, tmp_path):
    # Made-up cells: quotes, line breaks, outer spaces, a long and a blank line, and files of different widths.
    (tmp_path / "a.csv").write_bytes(b'No,"Name, full",\n 001 ,"x ""q"" \\ y",NA\n,,\n"a\r\nb",1.50,,extra\n')
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.csv").write_bytes(b'Only\r\n""\r\nz\r\n')
    files, lines = read_register_files(spark, str(tmp_path))
    heads = {r.path[-5:]: (r.headers, r.n_lines) for r in files.collect()}
    assert heads == {"a.csv": (["No", "Name, full", ""], 3), "b.csv": (["Only"], 2)}
    got = sorted((r.path[-5:], r.line_no, r.cells) for r in lines.collect())
    assert got == [("a.csv", 1, [" 001 ", 'x "q" \\ y', "NA"]), ("a.csv", 2, ["", "", ""]),
                   ("a.csv", 3, ["a\r\nb", "1.50", ""]), ("b.csv", 1, [""]), ("b.csv", 2, ["z"])]
