"""Clean audits told from unchecked ones, on rows worked out by hand."""

from ledgerlens.operators.coverage import NEEDED_FIELDS, audit_check_coverage

PURCHASE = ["invoice_date", "invoice_number", "total_invoice_value", "vendor_gstin", "vendor_name"]


def test_status_of_every_check(spark):
    runs = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "audit_id long")
    manifest = spark.createDataFrame([(3, False), (4, True)], "audit_id long, valid boolean")
    tds = ["tds_deducted", "tds_section", "vendor_name"]
    presence = spark.createDataFrame(
        [(1, "purchase", PURCHASE), (1, "tds", tds), (2, "tds", [*tds, "amount_paid"]), (3, "purchase", ["has_po"])],
        "audit_id long, doc_type string, fields array<string>")
    findings = spark.createDataFrame(
        [(1, "DUPLICATE_INVOICE"), (1, "DUPLICATE_INVOICE"), (3, "INVOICE_WITHOUT_PO"), (9, "RISKY_ITC")],
        "audit_id long, issue_type string")
    got = {(r.audit_id, r.issue_type): (r.status, r.missing, r.finding_count)
           for r in audit_check_coverage(runs, manifest, presence, findings).collect()}
    assert len(got) == 5 * len(NEEDED_FIELDS)
    assert got[1, "DUPLICATE_INVOICE"] == ("ran", [], 2)
    assert got[1, "INVOICE_WITHOUT_PO"] == ("skipped", ["purchase.has_po"], 0)
    assert got[1, "TDS_UNKNOWN_SECTION"] == ("ran", [], 0)
    assert got[1, "TDS_INCORRECT_DEDUCTION"] == ("skipped", ["tds.amount_paid"], 0)
    assert got[1, "RISKY_ITC"] == ("skipped", ["gstr2b.invoice_number", "gstr2b.total_invoice_value", "gstr2b.vendor_gstin"], 0)
    assert got[2, "TDS_UNKNOWN_SECTION"] == ("not_needed", [], 0)
    assert got[2, "TDS_INCORRECT_DEDUCTION"] == ("ran", [], 0)
    # Uploads that are not valid are never audited, whatever their files hold.
    assert got[3, "INVOICE_WITHOUT_PO"] == ("rejected", [], 0)
    assert all(got[4, issue] == ("skipped", sorted(fields), 0) for issue, fields in NEEDED_FIELDS.items())
    assert got[None, "INVOICE_WITHOUT_PO"] == ("skipped", ["purchase.has_po"], 0)
