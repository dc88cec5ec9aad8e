"""Risk totals and category summaries from the findings of each audit.

All figures come from one aggregate over the wide findings table, grouped by
audit, and are left-joined to the runs so clean audits show zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEC2 = "decimal(20,2)"


def _r2(c):
    return F.bround(c, 2).cast(DEC2)


def _sum_if(issue: str, value):
    return F.sum(F.when(F.col("issue_type") == issue, F.coalesce(value, F.lit(0))))


def _cnt(*issues: str):
    return F.count_if(F.col("issue_type").isin(*issues))


def finding_totals(findings: DataFrame) -> DataFrame:
    """One row per audit with the unrounded sums and counts every report figure needs."""
    shortfall = F.bround(F.col("expected_tds"), 2) - F.col("tds_deducted")
    return findings.groupBy("audit_id").agg(
        _sum_if("DUPLICATE_INVOICE", F.col("amount")).alias("dup_amt"),
        _sum_if("INVOICE_WITHOUT_PO", F.col("amount")).alias("nopo_amt"),
        _sum_if("RISKY_ITC", F.col("amount")).alias("risky_amt"),
        _sum_if("UNCLAIMED_ITC", F.col("amount")).alias("unclaimed_amt"),
        _sum_if("EXCESS_ITC_CLAIMED", F.col("amount")).alias("excess_amt"),
        _sum_if("TDS_INCORRECT_DEDUCTION", shortfall).alias("tds_amt"),
        _cnt("TDS_INCORRECT_DEDUCTION").alias("incorrect_count"),
        _cnt("DUPLICATE_INVOICE", "INVOICE_WITHOUT_PO").alias("vendor_count"),
        _cnt("TDS_INCORRECT_DEDUCTION", "TDS_UNKNOWN_SECTION").alias("tds_count"),
        _cnt("RISKY_ITC", "UNCLAIMED_ITC", "EXCESS_ITC_CLAIMED").alias("gst_count"),
        F.count(F.lit(1)).alias("finding_count"),
    )


def _per_run(runs: DataFrame, findings: DataFrame) -> DataFrame:
    return runs.select("audit_id").join(finding_totals(findings), "audit_id", "left")


def _z2(c: str):
    return _r2(F.coalesce(F.col(c), F.lit(0)))


def vendor_risk_totals(runs: DataFrame, findings: DataFrame) -> DataFrame:
    t = _per_run(runs, findings)
    return t.select(
        "audit_id", _z2("dup_amt").alias("duplicate_payment_risk"), _z2("nopo_amt").alias("unauthorized_spend_risk"),
        _r2(F.coalesce("dup_amt", F.lit(0)) + F.coalesce("nopo_amt", F.lit(0))).alias("total_risk"))


def tds_liability_totals(runs: DataFrame, findings: DataFrame) -> DataFrame:
    t = _per_run(runs, findings)
    return t.select("audit_id", F.coalesce("incorrect_count", F.lit(0)).cast("bigint").alias("incorrect_count"),
                    _z2("tds_amt").alias("total_liability_risk"))


def gst_itc_totals(runs: DataFrame, findings: DataFrame) -> DataFrame:
    t = _per_run(runs, findings)
    return t.select("audit_id", _z2("unclaimed_amt").alias("unclaimed_itc_opportunity"),
                    _z2("risky_amt").alias("risky_itc_exposure"))


def risk_exposure(runs: DataFrame, findings: DataFrame) -> DataFrame:
    """Risk buckets; the total adds the rounded critical, high, medium and TDS figures."""
    t = _per_run(runs, findings)
    crit, high, med, tds = _z2("dup_amt"), _z2("nopo_amt"), _z2("risky_amt"), _z2("tds_amt")
    return t.select(
        "audit_id", crit.alias("critical"), high.alias("high"), med.alias("medium"),
        _z2("unclaimed_amt").alias("opportunity"), tds.alias("tds_liability"),
        (crit + high + med + tds).cast(DEC2).alias("total_exposure"))


# The sentence of a category without findings, and the noun of each category.
NO_ISSUES = {
    "vendor": "No vendor issues were found: no duplicate invoices and every invoice has a purchase order.",
    "tds": "No TDS issues were found: every deduction matches its section's rate.",
    "gst": "No GST issues were found: purchases, GSTR-2B and GSTR-3B reconcile.",
}
LABELS = {"vendor": "vendor", "tds": "TDS", "gst": "GST"}
HEADLINES = {"vendor": "money at risk", "tds": "net TDS shortfall", "gst": "ITC at stake"}


def category_summaries(runs: DataFrame, findings: DataFrame) -> DataFrame:
    """Per run and category: finding count, headline amount and a summary sentence."""
    t = _per_run(runs, findings)
    vendor_amt = _r2(F.coalesce("dup_amt", F.lit(0)) + F.coalesce("nopo_amt", F.lit(0)))
    tds_amt = _z2("tds_amt")
    gst_amt = (_z2("risky_amt") + _z2("unclaimed_amt") + _z2("excess_amt")).cast(DEC2)
    cats = F.array(
        F.struct(F.lit("vendor").alias("category"), F.coalesce("vendor_count", F.lit(0)).alias("n"),
                 vendor_amt.alias("amt")),
        F.struct(F.lit("tds").alias("category"), F.coalesce("tds_count", F.lit(0)).alias("n"), tds_amt.alias("amt")),
        F.struct(F.lit("gst").alias("category"), F.coalesce("gst_count", F.lit(0)).alias("n"), gst_amt.alias("amt")),
    )
    rows = t.select("audit_id", F.inline(cats))
    sentence = F.lit(None).cast("string")
    for cat in ["vendor", "tds", "gst"]:
        sentence = F.when(
            F.col("category") == cat,
            F.when(F.col("n") == 0, F.lit(NO_ISSUES[cat])).otherwise(F.concat(
                F.col("n").cast("string"), F.lit(" " + LABELS[cat] + " finding"),
                F.when(F.col("n") == 1, F.lit("")).otherwise(F.lit("s")),
                F.lit(" with " + HEADLINES[cat] + " of ₹"), F.format_number(F.col("amt"), 2), F.lit("."))),
        ).otherwise(sentence)
    return rows.select("audit_id", "category", F.col("n").cast("bigint").alias("finding_count"),
                       F.col("amt").cast(DEC2).alias("headline_amount"), (F.col("n") > 0).alias("has_issues"),
                       sentence.alias("summary"))
