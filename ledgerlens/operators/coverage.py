"""Which checks ran in each audit, and what kept the others from running.

An audit without findings is clean only if its checks could run. A check is
skipped when a field that it needs is null on every line of its register, or
when the register has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields without which a check has nothing to compare, as register type and field.
NEEDED_FIELDS = {
    "DUPLICATE_INVOICE": ["purchase.invoice_date", "purchase.invoice_number", "purchase.total_invoice_value",
                          "purchase.vendor_name"],
    "INVOICE_WITHOUT_PO": ["purchase.has_po"],
    "TDS_INCORRECT_DEDUCTION": ["tds.amount_paid", "tds.tds_deducted", "tds.tds_section", "tds.vendor_name"],
    "TDS_UNKNOWN_SECTION": ["tds.tds_deducted", "tds.tds_section", "tds.vendor_name"],
    **dict.fromkeys(["RISKY_ITC", "UNCLAIMED_ITC"], [
        "gstr2b.invoice_number", "gstr2b.total_invoice_value", "gstr2b.vendor_gstin", "purchase.invoice_number",
        "purchase.total_invoice_value", "purchase.vendor_gstin", "purchase.vendor_name"]),
    "EXCESS_ITC_CLAIMED": ["gstr2b.total_invoice_value", "gstr3b.itc_claimed"],
}


def audit_check_coverage(runs: DataFrame, manifest: DataFrame, presence: DataFrame, findings: DataFrame) -> DataFrame:
    """(audit_id, issue_type, status, missing, finding_count) of every run and check.

    ``manifest`` has the validity of upload runs, ``presence`` the fields that
    each register of an audit has. The status is 'rejected' for runs whose
    uploads are not valid, 'skipped' for want of the ``missing`` fields,
    'not_needed' for unknown TDS sections where paid amounts allow the full
    deduction check, and otherwise 'ran'. Only checks that ran count findings.
    """
    # At most one row for each register type of an audit.
    present = presence.groupBy("audit_id").agg(F.flatten(F.collect_list(
        F.transform("fields", lambda field: F.concat_ws(".", "doc_type", field)))).alias("present"))
    counts = findings.groupBy("audit_id", "issue_type").agg(F.count(F.lit(1)).alias("found"))
    rejected = manifest.filter("not valid").select("audit_id", F.lit(True).alias("rejected")).distinct()
    checks = F.explode(F.create_map(*[x for issue, fields in NEEDED_FIELDS.items() for x in (
        F.lit(issue), F.array(*map(F.lit, fields)))])).alias("issue_type", "needed")
    every = runs.select("audit_id").join(present, "audit_id", "left").join(rejected, "audit_id", "left").select(
        "audit_id", "rejected", F.coalesce("present", F.array().cast("array<string>")).alias("present"), checks)
    missing = F.array_sort(F.array_except("needed", "present"))
    full_check = (F.col("issue_type") == "TDS_UNKNOWN_SECTION") & F.array_contains("present", "tds.amount_paid")
    status = (F.when(F.col("rejected"), "rejected").when(F.size("missing") > 0, "skipped")
              .when(full_check, "not_needed").otherwise("ran"))
    return every.withColumn("missing", missing).withColumn("status", status).join(
        counts, ["audit_id", "issue_type"], "left").select(
        "audit_id", "issue_type", "status", "missing",
        F.when(F.col("status") == "ran", F.coalesce("found", F.lit(0))).otherwise(0).cast("bigint").alias("finding_count"))
