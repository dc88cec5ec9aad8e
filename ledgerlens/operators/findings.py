"""Finding producers: duplicate invoices, invoices without a PO, TDS checks.

Each producer returns its own columns; ``to_wide`` projects any of them onto
the one wide finding schema so they can be bag-unioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, AuditRules
from ledgerlens.functions import MONEY, norm_key
from ledgerlens.operators.registers import amount, date, gated

FINDING_COLUMNS = [
    ("audit_id", "bigint"), ("source_row_id", "bigint"), ("issue_type", "string"),
    ("vendor", "string"), ("invoice_number", "string"), ("amount", MONEY), ("count", "bigint"),
    ("section", "string"), ("amount_paid", MONEY), ("expected_tds", MONEY),
    ("tds_deducted", MONEY), ("details", "string"),
]


def to_wide(df: DataFrame) -> DataFrame:
    """Project findings of one type onto the wide finding schema (missing fields null)."""
    have = set(df.columns)
    return df.select(*[
        (F.col(n) if n in have else F.lit(None)).cast(t).alias(n) for n, t in FINDING_COLUMNS
    ])


def union_findings(*parts: DataFrame) -> DataFrame:
    out = to_wide(parts[0])
    for p in parts[1:]:
        out = out.unionByName(to_wide(p))
    return out


def invoices_without_po(purchase: DataFrame) -> DataFrame:
    """Purchase lines whose PO flag, upper-cased but not trimmed, is NO, N or blank."""
    flagged = purchase.filter(F.upper(F.col("has_po")).isin("NO", "N", ""))
    return flagged.select(
        "audit_id", F.col("row_id").alias("source_row_id"),
        F.lit("INVOICE_WITHOUT_PO").alias("issue_type"),
        F.col("vendor_name").alias("vendor"), "invoice_number",
        amount(flagged, "total_invoice_value").alias("amount"),
        F.lit("No Purchase Order linked.").alias("details"),
    )


def duplicate_invoices(purchase: DataFrame) -> DataFrame:
    """Groups of two or more lines with the same raw vendor, number and date text.

    The amount is the group's first line's (smallest row_id). Partial
    aggregation combines map-side, so a hot vendor does not load one task.
    """
    keys = ["vendor_name", "invoice_number", "invoice_date", "total_invoice_value"]
    rows = gated(purchase, keys).filter(
        F.col("vendor_name").isNotNull() & F.col("invoice_number").isNotNull() & F.col("invoice_date").isNotNull())
    groups = rows.groupBy("audit_id", "vendor_name", "invoice_number", "invoice_date").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct(F.col("row_id"), amount(rows, "total_invoice_value").alias("amount"))).alias("first"),
    ).filter(F.col("count") >= 2)
    return groups.select(
        "audit_id", F.col("first.row_id").alias("source_row_id"),
        F.lit("DUPLICATE_INVOICE").alias("issue_type"),
        F.col("vendor_name").alias("vendor"), "invoice_number",
        F.col("first.amount").alias("amount"),
        F.concat(F.lit("Found "), F.col("count").cast("string"), F.lit(" instances.")).alias("details"),
        "count", F.col("invoice_date").alias("invoice_date_text"),
    )


def vendor_findings(purchase: DataFrame) -> DataFrame:
    """Duplicate invoices followed by invoices without a PO, every row kept."""
    return union_findings(duplicate_invoices(purchase), invoices_without_po(purchase))


def rate_table(spark, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The TDS rate per section as a tiny table (a handful of rows, broadcast)."""
    return spark.createDataFrame(
        [(k, Decimal(v)) for k, v in rules.tds_rates.items()], "section string, rate decimal(6,4)")


def _section(c: Column) -> Column:
    return norm_key(c)


def tds_incorrect_deductions(tds: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Payments whose deduction is off the section's rate by more than the tolerance."""
    keys = ["vendor_name", "tds_section", "tds_deducted", "amount_paid"]
    rates = F.broadcast(rate_table(tds.sparkSession, rules))
    rows = gated(tds, keys).withColumn("section", _section(F.col("tds_section")))
    rows = rows.join(rates, "section").select(
        "audit_id", "row_id", "vendor_name", "section", "rate",
        amount(rows, "amount_paid").alias("paid"), amount(rows, "tds_deducted").alias("deducted"),
    ).withColumn("expected", F.col("paid") * F.col("rate"))
    flagged = rows.filter(F.abs(F.col("deducted") - F.col("expected")) > F.lit(Decimal(rules.tds_tolerance)))
    shortfall = F.bround(F.col("expected") - F.col("deducted"), 2).cast("decimal(20,2)")
    return flagged.select(
        "audit_id", F.col("row_id").alias("source_row_id"),
        F.lit("TDS_INCORRECT_DEDUCTION").alias("issue_type"),
        F.col("vendor_name").alias("vendor"), "section",
        F.col("paid").alias("amount_paid"), F.col("deducted").alias("tds_deducted"),
        F.bround(F.col("expected"), 2).cast("decimal(20,2)").alias("expected_tds"),
        shortfall.alias("shortfall"),
        F.concat(F.lit("Shortfall of "), shortfall.cast("string")).alias("details"),
    )


def tds_unknown_sections(tds: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Without an amount paid, payments under a section that has no known rate."""
    rates = F.broadcast(rate_table(tds.sparkSession, rules).select("section"))
    rows = gated(tds, ["vendor_name", "tds_section", "tds_deducted"], ["amount_paid"]).withColumn(
        "section", _section(F.col("tds_section")))
    rows = rows.join(rates, rows.section.eqNullSafe(rates.section), "left_anti")
    return rows.select(
        "audit_id", F.col("row_id").alias("source_row_id"),
        F.lit("TDS_UNKNOWN_SECTION").alias("issue_type"),
        F.col("vendor_name").alias("vendor"), "section",
        amount(rows, "tds_deducted").alias("tds_deducted"),
        F.concat(F.lit("TDS deducted under an unrecognized or non-standard section '"),
                 F.coalesce(F.col("section"), F.lit("")), F.lit("'.")).alias("details"),
    )


def invoices_booked_again(runs: DataFrame, purchase: DataFrame) -> DataFrame:
    """Invoices that one company booked in two or more audits.

    Lines are summed per audit first, so the list of audits is built from one
    row per audit and not from the lines.
    """
    keys = ["user_id", "company_name", "invoice_number", "vendor_gstin"]
    lines = purchase.select(
        "audit_id", norm_key(F.col("invoice_number")).alias("invoice_number"),
        norm_key(F.col("vendor_gstin")).alias("vendor_gstin"), date(purchase, "invoice_date").alias("day"),
        amount(purchase, "total_invoice_value").alias("amount")).filter("invoice_number != '' AND vendor_gstin != ''")
    per_audit = lines.groupBy("audit_id", "invoice_number", "vendor_gstin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    of_company = per_audit.join(runs.select("audit_id", "user_id", "company_name", "requested_at"), "audit_id")
    return of_company.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("requested_at", "audit_id")))["audit_id"].alias("audit_ids"),
        F.sum("n").alias("lines"), F.sum("amount").cast("decimal(30,4)").alias("total_amount"),
        F.min("first_day").alias("first_date"), F.max("last_day").alias("last_date")).filter(F.size("audit_ids") > 1)
