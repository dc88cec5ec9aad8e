"""The hand-worked Demo audit: every rule, metric and total."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from ledgerlens.config import AuditRules
from ledgerlens.operators import findings as fnd
from ledgerlens.operators import metrics as met
from ledgerlens.operators import reconcile as rec
from ledgerlens.operators import risk
from ledgerlens.operators.audit import all_findings
from ledgerlens.operators.history import tag_repeats


@pytest.fixture(scope="module")
def reg(spark):
    return golden.registers(spark)


@pytest.fixture(scope="module")
def runs(spark):
    return golden.runs(spark, [(1, 7, "Demo", 1)])


def test_enrichment_uses_raw_gstin(reg):
    out = rec.enrich_vendor_names(reg.gstr2b, reg.purchase).orderBy("row_id")
    assert [r.vendor_name for r in out.collect()] == ["Acme", None, "Bolt", "Core", "Core", "Bolt", None]


def test_risky_and_unclaimed(reg):
    risky = rec.risky_itc(reg.purchase, reg.gstr2b)
    unclaimed = rec.unclaimed_itc(reg.purchase, reg.gstr2b)
    assert sorted(r.source_row_id for r in risky.collect()) == [4, 6]
    assert risky.agg(F.sum("amount")).first()[0] == Decimal("6260")
    got = sorted((r.source_row_id, r.vendor) for r in unclaimed.collect())
    assert got == [(6, "Bolt"), (7, None)]


def test_duplicates_take_first_amount(reg):
    d = fnd.duplicate_invoices(reg.purchase).collect()
    assert [(r.vendor, r.invoice_number, r["count"], r.amount, r.source_row_id) for r in d] == [
        ("Acme", "INV-1", 2, Decimal("1180"), 1)]


def test_without_po(reg):
    rows = fnd.invoices_without_po(reg.purchase).collect()
    assert sorted(r.source_row_id for r in rows) == [3, 4]
    assert sum(r.amount for r in rows) == Decimal("8260")


def test_tds_deductions(reg):
    rows = {r.source_row_id: r for r in fnd.tds_incorrect_deductions(reg.tds).collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2].shortfall == Decimal("500.00") and rows[3].shortfall == Decimal("-100.00")
    assert rows[3].details == "Shortfall of -100.00"
    assert fnd.tds_unknown_sections(reg.tds).count() == 0


def test_unknown_section_only_without_amount_paid(spark):
    reg = golden.registers(spark, drop_amount_paid=True)
    rows = fnd.tds_unknown_sections(reg.tds).collect()
    assert [(r.source_row_id, r.section) for r in rows] == [(5, "194H")]
    assert fnd.tds_incorrect_deductions(reg.tds).count() == 0


def test_excess_itc(reg):
    r = rec.excess_itc_claimed(reg.gstr2b, reg.gstr3b).first()
    assert r.amount == Decimal("461.00")
    assert r.details == "ITC claimed in GSTR-3B (₹7,000.00) exceeds ITC available in GSTR-2B (₹6,539.00)."


def test_spend_metrics(reg, runs):
    e = met.vendor_spend_exposure(runs, reg.purchase).first()
    assert (e.total_spend, e.concentration_pct, e.top_vendor_count) == (Decimal("13000.00"), Decimal("100.00"), 3)
    e2 = met.vendor_spend_exposure(runs, reg.purchase, AuditRules(top_n=2)).first()
    assert e2.concentration_pct == Decimal("89.54")
    top = [(r.rank, r.vendor, r.spend) for r in met.top_vendors(reg.purchase).orderBy("rank").collect()]
    assert top == [(1, "Bolt", Decimal("6900.00")), (2, "Acme", Decimal("4740.00")), (3, "Core", Decimal("1360.00"))]


def test_quality_score_rounds_half_even(reg, runs):
    q = met.invoice_quality_score(runs, reg.purchase).first()
    assert (q.po_linked, q.total_invoices, q.score, q.grade) == (5, 8, 62, "C")


def test_monthly_trend_drops_bad_date(reg):
    m = sorted((r.month, r.spend) for r in met.monthly_spend_trend(reg.purchase).collect())
    assert m == [("2024-07", Decimal("4740")), ("2024-08", Decimal("6900")), ("2024-09", Decimal("1000"))]


def test_payment_patterns_count_pairs(reg, runs):
    pairs = met.payment_invoice_pairs(reg.purchase, reg.tds)
    assert pairs.count() == 10
    p = met.payment_patterns(runs, reg.purchase, reg.tds).first()
    assert (p.pairs, p.valid_pairs, p.avg_payment_days, p.weekend_payments, p.late_payments, p.bulk_payment_days) == (
        10, 8, 25, 5, 4, 0)
    # The running-sum statistics equal the explicit pair table.
    agg = pairs.agg(F.count(F.lit(1)), F.count_if(F.col("lag_days") >= 0),
                    F.sum(F.when(F.col("lag_days") >= 0, F.col("lag_days"))), F.count_if("weekend"),
                    F.count_if(F.col("lag_days") > 30)).first()
    assert (agg[0], agg[1], agg[2] // agg[1], agg[3], agg[4]) == (10, 8, 25, 5, 4)
    assert p.total_lag_days == agg[2]


def test_risk_totals(reg, runs):
    f = all_findings(reg)
    assert f.count() == 10
    v = risk.vendor_risk_totals(runs, f).first()
    assert v.total_risk == Decimal("9440.00")
    assert risk.tds_liability_totals(runs, f).first().total_liability_risk == Decimal("400.00")
    r = risk.risk_exposure(runs, f).first()
    assert (r.critical, r.high, r.medium, r.opportunity, r.total_exposure) == (
        Decimal("1180.00"), Decimal("8260.00"), Decimal("6260.00"), Decimal("1000.00"), Decimal("16100.00"))
    cats = {c.category: c for c in risk.category_summaries(runs, f).collect()}
    assert cats["gst"].headline_amount == Decimal("7721.00") and cats["vendor"].finding_count == 3


def test_fingerprints(spark, reg, runs):
    audits, stored = golden.empty_history(spark)
    t = tag_repeats(all_findings(reg), runs, audits, stored)
    fps = {r.fingerprint for r in t.collect()}
    for fp in ["Demo-DUPLICATE_INVOICE-Acme-INV-1-1180.0", "Demo-TDS_INCORRECT_DEDUCTION-Acme",
               "Demo-UNCLAIMED_ITC-nan-INV-9-300.0", "Demo-EXCESS_ITC_CLAIMED-N/A-N/A-461.0"]:
        assert fp in fps


def test_repeats_across_runs_of_one_batch(spark):
    reg = golden.registers(spark, audit_ids=(11, 12, 13, 14))
    runs = golden.runs(spark, [(11, 7, "Demo", 1), (12, 7, "Demo", 2), (13, 7, "Demo", 3), (14, 8, "Demo", 2)])
    audits, stored = golden.empty_history(spark)
    t = tag_repeats(all_findings(reg), runs, audits, stored)
    dup = {r.audit_id: r.past_occurrences for r in t.filter("issue_type = 'DUPLICATE_INVOICE'").collect()}
    assert dup == {11: 0, 12: 1, 13: 2, 14: 0}
    # Two TDS findings of one vendor share a fingerprint; copies in one audit never count.
    acme = {r.audit_id: r.past_occurrences for r in t.filter(
        "issue_type = 'TDS_INCORRECT_DEDUCTION' AND vendor = 'Acme'").collect()}
    assert acme == {11: 0, 12: 1, 13: 2, 14: 0}


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    reg = golden.registers(spark, audit_ids=(31, 32))
    base = _rows(all_findings(reg))
    for n in (1, 3, 7):
        shuffled = type(reg)(*[df.repartition(n) for df in (reg.purchase, reg.gstr2b, reg.tds, reg.gstr3b)])
        assert _rows(all_findings(shuffled)) == base


def test_a_batch_equals_each_audit_alone(spark):
    reg = golden.registers(spark, audit_ids=(41, 42, 43), drop_amount_paid=False)
    together = _rows(all_findings(reg))
    alone = []
    for a in (41, 42, 43):
        alone += _rows(all_findings(reg.restrict(spark.createDataFrame([(a,)], "audit_id bigint"))))
    assert sorted(alone) == together
