"""Stored history across batches, reruns, streams with excess claims, and exact figures."""

import os
import shutil

import pandas as pd
import pytest

import oracle
from ledgerlens.operators.mapping import propose_amount_formulas, propose_column_mappings
from ledgerlens.operators.metrics import top_vendors
from ledgerlens.operators.history import tag_repeats
from ledgerlens.plans import batch, cycle
from ledgerlens.plans.store import store_audit_results
from ledgerlens.sources.tables import AuditTables
from ledgerlens.streaming import jobs
from pyspark.sql import functions as F


def same(a, b):
    assert oracle.rows_of([tuple(r) for r in a.collect()]) == oracle.rows_of([tuple(r) for r in b.collect()])


@pytest.fixture(scope="module")
def claims(small, tmp_path_factory):
    """The small tables with far too high credit claims, made up for this test."""
    folder = tmp_path_factory.mktemp("claims")
    for name in os.listdir(small):
        if name != "gstr3b_register.parquet":
            shutil.copy(os.path.join(small, name), folder)
    rows = pd.read_parquet(os.path.join(small, "gstr3b_register.parquet"))
    rows.assign(itc_claimed="999999999").to_parquet(folder / "gstr3b_register.parquet", index=False)
    return str(folder)


def test_stream_keeps_excess_claims(spark, claims):
    want = batch.tag_repeat_findings(spark, claims)
    assert want.filter("issue_type = 'EXCESS_ITC_CLAIMED'").count() > 0
    same(jobs.audit_runs_stream(spark, claims), want)


def test_next_batch_sees_stored_findings_and_reruns_replace(spark, small, tmp_path):
    out = str(tmp_path)
    before = oracle.rows_of([tuple(r) for r in batch.audit_registers_batch(spark, small, out, "2025-07").collect()])
    first = batch.audit_registers_batch(spark, small, out, "2025-07")
    assert oracle.rows_of([tuple(r) for r in first.collect()]) == before
    audit = batch.register_audit(spark, small)
    later = audit.runs.withColumns({"audit_id": F.col("audit_id") + 10_000_000,
                                    "requested_at": F.lit("2030-01-01").cast("timestamp")})
    shifted = batch.Registers(*[df.withColumn("audit_id", F.col("audit_id") + 10_000_000)
                                for df in audit.registers.as_dict().values()])
    second = batch.RegisterAudit(later, shifted, audit.audits, audit.audit_findings).run(out, "2025-08")
    assert second.filter("NOT is_repeat AND fingerprint IS NOT NULL").count() == 0
    none = store_audit_results(first.limit(0), audit.runs, f"{out}/history", "2025-07")
    assert none.count() == 0
    assert spark.read.parquet(f"{out}/history/audit_findings").filter("audit_id < 10000000").count() == 0


def test_share_just_above_a_tie(spark):
    rows = [(1, 1, "a", "12345000.0040"), (1, 2, "b", "87654999.9960"), (2, 3, "a", "12.3450"), (2, 4, "b", "87.6550")]
    text = [(a, r, "2025-01-01", "1", v, "", x, x, "Y") for a, r, v, x in rows]
    df = spark.createDataFrame(text, "audit_id long, row_id long, invoice_date string, invoice_number string, vendor_name string, "
                               "vendor_gstin string, taxable_value string, total_invoice_value string, has_po string")
    got = {(r.audit_id, r.vendor): str(r.share_pct) for r in top_vendors(df).collect()}
    assert got == {(1, "a"): "12.35", (1, "b"): "87.65", (2, "a"): "12.34", (2, "b"): "87.66"}


def test_headers_are_read_by_their_words(spark):
    headers = [["Bill No", "Amount", "CGST Amount", "SGST Amount"], ["Taxable Amount", "IGST @ 18%", "Round Off"]]
    files = spark.createDataFrame([(i, i, "purchase", f"{i}.csv", 10, h) for i, h in enumerate(headers)],
                                  "file_id long, audit_id long, doc_type string, file_name string, n_bytes long, headers array<string>")
    found = propose_column_mappings(files)
    base = {r.file_id: r.source_column for r in found.filter("field = 'Taxable_Value'").collect()}
    assert base == {0: "Amount", 1: "Taxable Amount"}
    sums = {r.file_id: (r.columns_to_add, r.columns_to_subtract) for r in propose_amount_formulas(files, found).collect()}
    assert sums == {0: (["Amount", "CGST Amount", "SGST Amount"], []), 1: (["Taxable Amount", "IGST @ 18%"], ["Round Off"])}


def test_months_count_like_one_batch_and_run_again(spark, small, tmp_path):
    out = str(tmp_path)
    first = oracle.rows_of([tuple(r) for r in cycle.monthly_audit_cycle(spark, small, out).collect()])
    runs, findings = (spark.read.parquet(f"{out}/stage/{name}") for name in ("runs", "findings"))
    t = AuditTables(spark, small)
    at_once = tag_repeats(findings, runs, t.audits, t.audit_findings).join(
        runs.select("audit_id", "batch_month", "source"), "audit_id")
    assert runs.select("batch_month").distinct().count() > 1 and {r[1] for r in first} == {"registers", "uploads"}
    columns = ["batch_month", "source", *[c for c in at_once.columns if c not in ("batch_month", "source")]]
    assert oracle.rows_of([tuple(r) for r in at_once.select(columns).collect()]) == first
    assert spark.read.parquet(f"{out}/history/audits").count() == runs.count()
    again = cycle.monthly_audit_cycle(spark, small, out)
    assert oracle.rows_of([tuple(r) for r in again.collect()]) == first


def test_every_run_has_a_readable_report(spark, small, tmp_path):
    published = batch.publish_audit_reports(spark, small, str(tmp_path)).collect()
    assert len(published) == batch.register_audit(spark, small).runs.count()
    for r in published:
        document = spark.read.json(r.report_url).first()
        assert (document.audit_id, document.finding_count) == (r.audit_id, r.finding_count)
