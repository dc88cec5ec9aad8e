"""Mapping uploaded files: acceptance rules, derived totals, proposals, learning."""

import os

from pyspark.sql import functions as F

from ledgerlens.operators import learned
from ledgerlens.operators import mapping as mp
from ledgerlens.plans import uploads

FILES_SCHEMA = ("file_id bigint, audit_id bigint, doc_type string, file_name string, n_bytes bigint, "
                "headers array<string>")
PROPOSALS_SCHEMA = ("proposal_id bigint, file_id bigint, field string, source_column string, "
                    "columns_to_add array<string>, columns_to_subtract array<string>, can_calculate boolean, "
                    "confidence string")

HEADERS = ["Date", "Bill No", "Party", "GSTIN", "Amount", "CGST", "SGST", "Discount", "PO"]


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_acceptance_rules(spark):
    files = _files(spark, [(1, 9, "purchase", "p.csv", 10, HEADERS)])
    props = spark.createDataFrame([
        (1, 1, "Invoice_Date", "Date", None, None, None, " High "),
        (2, 1, "Invoice_Number", "bill no", None, None, None, "high"),          # not a header (case)
        (3, 1, "Vendor_Name", "Party", None, None, None, "medium"),             # lenient only
        (4, 1, "Total_Invoice_Value", None, ["Amount", "CGST", "SGST"], ["Discount", "Nope"], True, "high"),
        (5, 1, "Taxable_Value", "Amount", None, None, None, "high"),
        (6, 1, "Total_Invoice_Value", "Amount", None, None, None, "high"),      # direct beats formula...
        (7, 1, "Has_PO", "PO", None, None, None, None),                         # null confidence is low
        (8, 1, "Vendor_GSTIN", None, ["GSTIN", "Missing"], [], True, "high"),   # strict needs all add columns
    ], PROPOSALS_SCHEMA)
    strict = {r.field: r for r in mp.accepted_mappings(props, files).collect()}
    # ...but its column went to Taxable_Value's smaller proposal id, so the field is dropped.
    assert sorted(strict) == ["Invoice_Date", "Taxable_Value"]
    lenient = {r.field: r for r in mp.accepted_mappings(props, files, "lenient").collect()}
    assert sorted(lenient) == ["Invoice_Date", "Taxable_Value", "Vendor_GSTIN", "Vendor_Name"]
    assert lenient["Vendor_GSTIN"].columns_to_add == ["GSTIN"]


def test_formula_totals_and_money(spark):
    files = _files(spark, [(1, 9, "purchase", "p.csv", 10, HEADERS)])
    props = spark.createDataFrame([
        (1, 1, "Total_Invoice_Value", None, ["Amount", "CGST", "SGST"], ["Discount"], True, "high"),
        (2, 1, "Taxable_Value", "Amount", None, None, None, "high")], PROPOSALS_SCHEMA)
    rows = spark.createDataFrame([
        (1, 1, 1, ["01.05.2024", "A", "Acme", "G", "1,000", "90", "90", "30", "Y"]),
        (2, 1, 2, ["01.05.2024", "B", "Acme", "G", "1000", "90", "90", "2000", "Y"]),
        (3, 1, 3, ["01.05.2024", "C", "Acme", "G", "(500)"])],
        "row_id bigint, file_id bigint, line_no bigint, cells array<string>")
    acc = mp.accepted_mappings(props, files)
    out = {(r.row_id, r.field): r for r in mp.uploads_to_registers(files, rows, acc).collect()}
    assert float(out[(1, "Total_Invoice_Value")].amount) == 1150
    assert float(out[(2, "Total_Invoice_Value")].amount) == 0
    assert float(out[(3, "Total_Invoice_Value")].amount) == 500
    assert out[(3, "Taxable_Value")].text == "(500)" and float(out[(3, "Taxable_Value")].amount) == -500
    regs = mp.upload_registers(files, rows, acc)
    p = {r.row_id: r for r in regs["purchase"].collect()}
    assert p[1].invoice_date is None and float(p[1].total_invoice_value) == 1150


def test_proposals_follow_header_context(spark):
    files = _files(spark, [
        (1, 9, "purchase", "a.csv", 10, HEADERS),
        (2, 9, "purchase", "b.csv", 10, ["Date", "Bill No", "Party", "Amount", "Total Amount"]),
        (3, 9, "purchase", "c.csv", 10, ["Date", "Bill No", "Party", "Amount"]),
        (4, 9, "tds", "d.csv", 10, ["Paid On", "Party", "Gross Amount", "Section", "TDS Amount"]),
        (5, 9, "gstr2b", "e.csv", 10, ["Invoice No", "GSTIN", "Taxable Value", "IGST"]),
        (6, 9, "sales_register", "f.csv", 10, ["Date", "Invoice No", "Customer", "Amount"])])
    p = {(r.file_id, r.field): r.source_column for r in mp.propose_column_mappings(files).collect()}
    assert p[(1, "Taxable_Value")] == "Amount" and p[(1, "Total_Invoice_Value")] is None
    assert p[(2, "Taxable_Value")] == "Amount" and p[(2, "Total_Invoice_Value")] == "Total Amount"
    assert p[(3, "Total_Invoice_Value")] == "Amount"
    assert p[(4, "Amount_Paid")] == "Gross Amount" and p[(4, "TDS_Section")] == "Section"
    assert p[(5, "Total_Invoice_Value")] is None
    assert p[(6, "Sales_Invoice_Value")] == "Amount"
    f = {r.file_id: r for r in mp.propose_amount_formulas(files, mp.propose_column_mappings(files)).collect()}
    assert f[1].columns_to_add == ["Amount", "CGST", "SGST"] and f[1].columns_to_subtract == ["Discount"]
    assert f[5].columns_to_add == ["Taxable Value", "IGST"]


def test_learned_mapping_on_held_out_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = uploads._t(spark, folder)
    prof = mp.column_profiles(mp.upload_cells(t.upload_files, t.upload_rows))
    acc = uploads.accepted(t)
    ex = learned.training_examples(acc, t.upload_files, prof)
    # Hold out every third file by id; learn on the rest.
    train = ex.filter(F.col("file_id") % 3 != 0)
    test_files = t.upload_files.filter(F.col("file_id") % 3 == 0)
    votes, cents = learned.learn_header_model(train)
    pred = learned.apply_header_model(test_files, prof, votes, cents)
    acc_row = learned.held_out_accuracy(pred, acc).first()
    assert acc_row.n > 0 and acc_row.accuracy >= 0.6, acc_row


def test_profiles_count_shapes(spark):
    cells = spark.createDataFrame(
        [(1, 0, "GSTIN", v) for v in ["27AAJCS4417M1ZQ", " 27aajcs4417m1zq", "", "x"]]
        + [(1, 1, "Section", v) for v in ["194C", "194 j", "194", ""]],
        "file_id bigint, column_index int, column_name string, value string")
    p = {r.column_index: r for r in mp.column_profiles(cells).collect()}
    assert p[0].n_blank == 1 and abs(p[0].share_gstin - 2 / 3) < 1e-9
    assert abs(p[1].share_section - 2 / 3) < 1e-9 and p[1].share_number == 1 / 3


def test_ingest_status_per_file_and_audit(spark):
    files = _files(spark, [(1, 9, "purchase", "p.csv", 10, HEADERS), (2, 9, "tds", "t.csv", 0, []),
                           (3, 8, "gstr2b", "g.csv", 5, []), (4, 9, "tds", None, 5, ["A"])])
    rows = spark.createDataFrame([(1, 1, 1, ["x"] * 9)], "row_id bigint, file_id bigint, line_no bigint, "
                                                         "cells array<string>")
    acc = mp.accepted_mappings(spark.createDataFrame([], PROPOSALS_SCHEMA), files)
    st = {r.file_id: r for r in mp.ingest_status(files, rows, acc).collect()}
    assert sorted(st) == [1, 2, 3] and st[1].ok and st[1].n_rows == 1 and not st[2].ok and st[2].error
    audits = {r.audit_id: r for r in mp.ingest_audit_status(mp.ingest_status(files, rows, acc)).collect()}
    assert audits[9].success and audits[9].errors == "2: file is empty"
    assert not audits[8].success and audits[8].errors == "3: file has no header row"


def test_proposals_reproduce_accepted_mappings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    acc = uploads.accepted_mappings(spark, folder)
    direct = acc.filter("kind = 'direct'").select("file_id", "field", "source_column")
    mine = uploads.propose_column_mappings(spark, folder).select("file_id", "field", F.col("source_column").alias("m"))
    r = direct.join(mine, ["file_id", "field"], "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("m") == F.col("source_column")).alias("ok")).first()
    assert r.n > 0 and r.ok / r.n >= 0.95, r
    formulas = acc.filter("kind = 'formula'").select("file_id", "field", "columns_to_add", "columns_to_subtract")
    got = uploads.propose_amount_formulas(spark, folder).select(
        "file_id", "field", F.col("columns_to_add").alias("a"), F.col("columns_to_subtract").alias("s"))
    f = formulas.join(got, ["file_id", "field"], "left").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("a") == F.col("columns_to_add")) & (F.col("s") == F.col("columns_to_subtract"))).alias("ok")
    ).first()
    assert f.n == 0 or f.ok / f.n >= 0.8, f
