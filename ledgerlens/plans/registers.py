"""Jobs over the register tables: typed registers, findings and metrics.

Every job takes the Spark session and the folder holding the tables, and
returns a DataFrame; none collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_RULES
from ledgerlens.operators import findings as fnd
from ledgerlens.operators import metrics as met
from ledgerlens.operators import reconcile as rec
from ledgerlens.operators import registers as regs
from ledgerlens.operators import risk
from ledgerlens.operators.audit import Registers, all_findings as _all_findings, purchase_findings, tds_findings
from ledgerlens.operators.findings import union_findings
from ledgerlens.operators.reconcile import itc_mismatches
from ledgerlens.plans.store import stage_registers
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import AuditTables, register_runs


def load_registers(t: AuditTables) -> Registers:
    return Registers(t.purchase, t.gstr2b, t.tds, t.gstr3b)


def typed_purchase_register(spark: SparkSession, folder: str) -> DataFrame:
    return regs.typed_purchase(AuditTables(spark, folder).purchase)


def typed_tds_register(spark: SparkSession, folder: str) -> DataFrame:
    return regs.typed_tds(AuditTables(spark, folder).tds)


def typed_gstr2b_register(spark: SparkSession, folder: str) -> DataFrame:
    """GSTR-2B with parsed date and invoice value, raw text kept beside them."""
    return regs.typed_gstr2b(AuditTables(spark, folder).gstr2b)


def typed_gstr3b_register(spark: SparkSession, folder: str) -> DataFrame:
    """GSTR-3B with its credit and cash amounts typed."""
    return regs.typed_gstr3b(AuditTables(spark, folder).gstr3b)


def register_field_presence(spark: SparkSession, folder: str) -> DataFrame:
    return regs.register_field_presence(load_registers(AuditTables(spark, folder)).as_dict())


def invoices_without_po(spark: SparkSession, folder: str) -> DataFrame:
    return fnd.invoices_without_po(AuditTables(spark, folder).purchase)


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return fnd.duplicate_invoices(AuditTables(spark, folder).purchase)


def vendor_findings(spark: SparkSession, folder: str) -> DataFrame:
    return fnd.vendor_findings(AuditTables(spark, folder).purchase)


def tds_incorrect_deductions(spark: SparkSession, folder: str) -> DataFrame:
    return fnd.tds_incorrect_deductions(AuditTables(spark, folder).tds)


def tds_unknown_sections(spark: SparkSession, folder: str) -> DataFrame:
    return fnd.tds_unknown_sections(AuditTables(spark, folder).tds)


def gstr2b_vendor_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return rec.enrich_vendor_names(t.gstr2b, t.purchase).select(
        "row_id", "audit_id", "invoice_number", "vendor_gstin", "total_invoice_value", "vendor_name", "filled")


def risky_itc(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return rec.risky_itc(t.purchase, t.gstr2b)


def unclaimed_itc(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return rec.unclaimed_itc(t.purchase, t.gstr2b)


def excess_itc_claimed(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return rec.excess_itc_claimed(t.gstr2b, t.gstr3b)


def gst_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice key of purchases and GSTR-2B: matched, or in one register only."""
    t = AuditTables(spark, folder)
    return rec.gst_reconciliation(t.purchase, t.gstr2b)


def invoices_booked_again(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that a company booked in more than one of its register audits."""
    t = AuditTables(spark, folder)
    return fnd.invoices_booked_again(register_runs(t.audit_runs), t.purchase)


def all_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding of every register audit, from registers read and typed once."""
    return _all_findings(stage_registers(spark, load_registers(AuditTables(spark, folder)), fresh_dir(spark, "registers")))


def _runs_and_registers(spark: SparkSession, folder: str):
    t = AuditTables(spark, folder)
    runs = register_runs(t.audit_runs)
    return t, runs, load_registers(t)


def vendor_spend_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t, runs, _ = _runs_and_registers(spark, folder)
    return met.vendor_spend_exposure(runs, t.purchase)


def top_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return met.top_vendors(AuditTables(spark, folder).purchase)


def invoice_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    t, runs, _ = _runs_and_registers(spark, folder)
    return met.invoice_quality_score(runs, t.purchase)


def monthly_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    return met.monthly_spend_trend(AuditTables(spark, folder).purchase)


def payment_invoice_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return met.payment_invoice_pairs(t.purchase, t.tds)


def payment_patterns(spark: SparkSession, folder: str) -> DataFrame:
    t, runs, _ = _runs_and_registers(spark, folder)
    return met.payment_patterns(runs, t.purchase, t.tds)


def bulk_payment_days(spark: SparkSession, folder: str) -> DataFrame:
    t, runs, _ = _runs_and_registers(spark, folder)
    return met.bulk_payment_days(runs, t.purchase, t.tds)


def vendor_payment_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return met.vendor_payment_profile(t.purchase, t.tds)


def payment_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t, runs, _ = _runs_and_registers(spark, folder)
    return met.payment_lag_quantiles(runs, t.purchase, t.tds)


def platform_vendor_reach(spark: SparkSession, folder: str) -> DataFrame:
    return met.platform_vendor_reach(AuditTables(spark, folder).purchase)


def _findings_of_runs(spark: SparkSession, folder: str):
    t, runs, reg = _runs_and_registers(spark, folder)
    return runs, _all_findings(stage_registers(spark, reg.restrict(runs), fresh_dir(spark, "registers")), DEFAULT_RULES)


def vendor_risk_totals(spark: SparkSession, folder: str) -> DataFrame:
    _, runs, reg = _runs_and_registers(spark, folder)
    return risk.vendor_risk_totals(runs, union_findings(*purchase_findings(reg.restrict(runs).purchase)))


def tds_liability_totals(spark: SparkSession, folder: str) -> DataFrame:
    _, runs, reg = _runs_and_registers(spark, folder)
    return risk.tds_liability_totals(runs, union_findings(*tds_findings(reg.restrict(runs).tds)))


def gst_itc_totals(spark: SparkSession, folder: str) -> DataFrame:
    _, runs, reg = _runs_and_registers(spark, folder)
    reg = reg.restrict(runs)
    return risk.gst_itc_totals(runs, union_findings(*itc_mismatches(reg.purchase, reg.gstr2b)))


def risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    runs, f = _findings_of_runs(spark, folder)
    return risk.risk_exposure(runs, f)


def category_summaries(spark: SparkSession, folder: str) -> DataFrame:
    runs, f = _findings_of_runs(spark, folder)
    return risk.category_summaries(runs, f)


def vendor_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerlens.operators.identity import vendor_identity_clusters as clusters
    t = AuditTables(spark, folder)
    return clusters(t.purchase, t.gstr2b)
