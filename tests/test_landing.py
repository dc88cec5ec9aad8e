"""A run is audited when its required files have landed, and again when more arrive."""

import datetime as dt

import pytest

from ledgerlens.streaming.landing import LandedUploads, audit_landed_uploads

HISTORY = ("id bigint, user_id bigint, company_name string, timestamp timestamp, report_url string",
           "id bigint, audit_id bigint, issue_type string, details string, fingerprint string, is_repeat boolean, timestamp timestamp")


def test_runs_are_audited_as_files_land(spark, tmp_path):
    folder = tmp_path / "landing"

    def land(audit, doc_type, file, data, name="r.csv"):
        place = folder / str(audit) / doc_type / str(file)
        place.mkdir(parents=True)
        (place / name).write_bytes(data)

    # Made-up registers: a bill without an order that two runs of one company both hold.
    bill = b"No,Party,Date,Total,PO\nB1,Acme,2024-05-01,100,%s\n"
    runs = spark.createDataFrame(
        [(i, 7, "Acme Ltd", "FY", "uploads", dt.datetime(2025, 5, i)) for i in (1, 2, 3)],
        "audit_id bigint, user_id bigint, company_name string, audit_period string, source string, requested_at timestamp")
    fields = {"Invoice_Number": "No", "Vendor_Name": "Party", "Invoice_Date": "Date", "Total_Invoice_Value": "Total", "Has_PO": "PO"}
    proposals = spark.createDataFrame(
        [(100 * file + i, file, field, column, None, None, None, "high") for file in (11, 21, 14)
         for i, (field, column) in enumerate(fields.items())],
        "proposal_id bigint, file_id bigint, field string, source_column string, columns_to_add array<string>, "
        "columns_to_subtract array<string>, can_calculate boolean, confidence string")
    history = [spark.createDataFrame([], schema) for schema in HISTORY]

    def run():
        return audit_landed_uploads(spark, str(folder), runs, proposals, *history)

    def repeats(landed):
        return sorted((r.audit_id, r.invoice_number, r.past_occurrences) for r in landed.tagged.collect()
                      if r.issue_type == "INVOICE_WITHOUT_PO")

    # The later run is complete first. The other one lacks a type, and one of its files cannot be read.
    for audit in (1, 2):
        land(audit, "purchase", 10 * audit + 1, bill % b"N")
        land(audit, "gstr2b", 10 * audit + 2, b"")
    land(2, "tds", 23, b"Party\nAcme\n")
    land(1, "vendor_master", 15, b"\xff\0", "v.xlsx")
    first = run()
    assert repeats(first) == [(2, "B1", 0)]
    assert [(r.audit_id, r.missing_required) for r in first.waiting.collect()] == [(1, ["tds"])]
    errors = {r.file_id: r.error for r in first.files.collect()}
    assert errors.pop(15).startswith("BadZipFile")
    assert errors == {11: None, 21: None, 12: "file is empty", 22: "file is empty", 23: None}

    # The earlier run completes, so the later one repeats its finding; then a further file adds to it.
    land(1, "tds", 13, b"Party\nAcme\n")
    assert repeats(run()) == [(1, "B1", 0), (2, "B1", 1)]
    land(1, "purchase", 14, (bill % b"N").replace(b"B1", b"B2"))
    last = run()
    assert repeats(last) == [(1, "B1", 0), (1, "B2", 0), (2, "B1", 1)]
    assert last.waiting.count() == 0
    assert sorted(r.id for r in last.audits.collect()) == [1, 2]
    assert last.audit_findings.filter("issue_type = 'INVOICE_WITHOUT_PO'").count() == 3
    assert repeats(run()) == repeats(last)


def test_files_of_many_batches_are_audited_together(spark, tmp_path, monkeypatch):
    # Made-up registers: each file comes in a batch of its own, the last one after the run is complete.
    for file, doc_type in enumerate(["purchase", "gstr2b", "tds", "purchase"]):
        place = tmp_path / "landing" / "1" / doc_type / str(file)
        place.mkdir(parents=True)
        (place / "r.csv").write_text(f"No,Party,PO\nB{file},Acme,N\n")
    runs = spark.createDataFrame(
        [(1, 7, "Acme Ltd", "FY", "uploads", dt.datetime(2025, 5, 1))],
        "audit_id bigint, user_id bigint, company_name string, audit_period string, source string, requested_at timestamp")
    proposals = spark.createDataFrame(
        [(10 * file + i, file, field, column, None, None, None, "high") for file in (0, 3)
         for i, (field, column) in enumerate({"Invoice_Number": "No", "Vendor_Name": "Party", "Has_PO": "PO"}.items())],
        "proposal_id bigint, file_id bigint, field string, source_column string, columns_to_add array<string>, "
        "columns_to_subtract array<string>, can_calculate boolean, confidence string")
    history = [spark.createDataFrame([], schema) for schema in HISTORY]

    def run():
        return audit_landed_uploads(spark, str(tmp_path / "landing"), runs, proposals, *history, max_files=1)

    def stopped(*args):
        raise RuntimeError("stopped")

    # An audit that was stopped is done by the next call, without new files.
    with monkeypatch.context() as m:
        m.setattr(LandedUploads, "_audit", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    landed = run()
    assert sorted(r.invoice_number for r in landed.tagged.collect() if r.issue_type == "INVOICE_WITHOUT_PO") == ["B0", "B3"]
    assert landed.files.count() == 4
    assert spark.read.parquet(f"{landed.base}/runs").count() == 1
