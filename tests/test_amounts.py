"""Base, tax and total columns told by their values, on files made up for the test."""

import os
import random

from ledgerlens.operators.amounts import amount_columns
from ledgerlens.plans import uploads

FILES = "file_id long, audit_id long, doc_type string, file_name string, headers array<string>"


def test_roles_follow_values_not_headers(spark):
    rng, files, rows = random.Random(3), [], []

    def add(file_id, lines, headers=("A", "B", "C", "D", "E"), name="a.csv"):
        files.append((file_id, 1, "purchase", name, headers))
        rows.extend((file_id, cells) for cells in lines)

    amounts = [rng.uniform(50, 90000) for _ in range(40)]
    text = [f"INV-{i}" for i in range(40)]
    add(1, [[f"{x * 1.18:.2f}", f"{x * .09:.2f}", t, f"Rs. {x:,.2f}", str(rng.randrange(1000, 9999))] for x, t in zip(amounts, text)])
    # The largest amounts lack a total, some cells hold no number, and lines are short, long or null.
    add(2, [[f"{x:.2f}", "" if x > 60000 else f"{x * 1.05:.2f}", "N/A" if i % 5 == 0 else f"{x * .05:.2f}", None, "", "9"]
            for i, x in enumerate(amounts)] + [["5"], [], None], ("Tax", "Tax", "Tax", "D", "E"))
    add(3, [[f"{x:.2f}", f"{x * rng.choice([.05, .12, .18, .28]):.2f}"] for x in amounts])  # rates differ
    add(4, [["2024", "18"]] * 40)  # never vary
    add(5, [[f"{x:.2f}", f"{x:.2f}"] for x in amounts])  # only equal
    add(6, [[f"{x:.2f}", f"{x * .18:.2f}"] for x in amounts[:4]])  # too few
    add(7, [[f"{x:.2f}", f"{x * .18:.2f}"] for x in amounts], name="")  # skipped without a name
    add(8, [], headers=None)
    got = amount_columns(spark.createDataFrame(files, FILES), spark.createDataFrame(rows, "file_id long, cells array<string>"))
    found = {(r.file_id, r.column_index): (r.column_name, r.role, round(r.ratio, 3)) for r in got.collect()}
    assert found == {(1, 0): ("A", "total", 1.18), (1, 1): ("B", "tax", .09), (1, 3): ("D", "base", 1),
                     (2, 0): ("Tax", "base", 1), (2, 1): ("Tax.1", "total", 1.05), (2, 2): ("Tax.2", "tax", .05)}


def test_agrees_with_the_headers_of_uploads(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder)
        if not os.path.isdir(path):
            continue
        roles = {(r.column_name, r.role) for r in uploads.formulas_proved_by_values(spark, path).collect()}
        assert {("Taxable", "base"), ("CGST", "tax"), ("SGST", "tax")} <= roles or folder == "odd"
        assert not {("CGST", "base"), ("Taxable", "tax"), ("Taxable Value", "tax"), ("IGST", "total")} & roles
