"""GST reconciliation between the purchase register and the portal's GSTR-2B.

Matching is on (invoice number, GSTIN), each stripped and upper-cased. The two
set differences are anti joins against the *distinct* keys of the other side,
so a key repeated many times on one side never multiplies rows, and a hot key
on the probing side is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import norm_key
from ledgerlens.operators.registers import amount, eligible_audits, gated, typed_twins, with_presence


def enrich_vendor_names(gstr2b: DataFrame, purchase: DataFrame) -> DataFrame:
    """Give GSTR-2B lines a vendor name where the audit's portal file has none.

    When the audit's GSTR-2B vendor_name is absent, it becomes the name on the
    first purchase line (smallest row_id) with the same raw GSTIN. The lookup
    is one row per (audit, GSTIN) built with a partial aggregate.
    """
    lookup = (gated(purchase, ["vendor_gstin", "vendor_name"])
              .filter(F.col("vendor_gstin").isNotNull())
              .groupBy("audit_id", "vendor_gstin")
              .agg(F.min(F.struct("row_id", "vendor_name")).alias("first"))
              .select("audit_id", "vendor_gstin", F.col("first.vendor_name").alias("looked_up")))
    g = with_presence(gstr2b)
    rows = g.join(lookup, ["audit_id", "vendor_gstin"], "left")
    filled = ~F.col("has_vendor_name")
    return rows.select(
        "row_id", "audit_id", "invoice_number", "vendor_gstin", "total_invoice_value",
        F.when(filled, F.col("looked_up")).otherwise(F.col("vendor_name")).alias("vendor_name"),
        filled.alias("filled"), *[c for c in typed_twins(g) if c != "has_vendor_name"],
    )


def _eligible_audits(purchase: DataFrame, gstr2b: DataFrame) -> DataFrame:
    """Audits whose purchases carry number, GSTIN, total and vendor name and whose
    GSTR-2B carries number, GSTIN and total. GSTR-2B's vendor name counts as
    present once enrichment has run, which the purchase-side requirement
    already guarantees. Two per-audit tables, joined, and broadcast to the lines."""
    need = ["invoice_number", "vendor_gstin", "total_invoice_value", "vendor_name"]
    return F.broadcast(eligible_audits(purchase, need).join(eligible_audits(gstr2b, need[:3]), "audit_id"))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("k_number", norm_key(F.col("invoice_number"))).withColumn(
        "k_gstin", norm_key(F.col("vendor_gstin")))


def _unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """The lines of ``left`` whose key ``right`` lacks, without their key columns.

    Most numbers and GSTINs are written like their key. Such a text is not
    moved beside the key but taken from it afterwards.
    """
    keys = right.select("audit_id", "k_number", "k_gstin").distinct()
    texts = {"invoice_number": "k_number", "vendor_gstin": "k_gstin"}
    left = left.withColumns({c: F.nullif(F.col(c), F.col(k)) for c, k in texts.items()})
    cond = ((left.audit_id == keys.audit_id) & left.k_number.eqNullSafe(keys.k_number)
            & left.k_gstin.eqNullSafe(keys.k_gstin))
    return left.join(keys, cond, "left_anti").withColumns(
        {c: F.coalesce(c, k) for c, k in texts.items()}).drop(*texts.values())


def itc_mismatches(purchase: DataFrame, gstr2b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(risky, unclaimed): purchase lines missing from GSTR-2B and the reverse.

    Matching needs no vendor names, so GSTR-2B is enriched only on its
    unmatched lines, the ones reported.
    """
    g_all = with_presence(gstr2b)
    ok = _eligible_audits(purchase, g_all)
    p = _keyed(purchase.join(ok, "audit_id", "left_semi"))
    g = _keyed(g_all.join(ok, "audit_id", "left_semi"))
    risky_rows = _unmatched(p, g)
    risky = risky_rows.select(
        "audit_id", F.col("row_id").alias("source_row_id"), F.lit("RISKY_ITC").alias("issue_type"),
        F.col("vendor_name").alias("vendor"), "invoice_number",
        amount(risky_rows, "total_invoice_value").alias("amount"),
        F.lit("In purchase register, not GSTR-2B.").alias("details"),
    )
    unclaimed_rows = enrich_vendor_names(_unmatched(g, p), purchase)
    unclaimed = unclaimed_rows.select(
        "audit_id", F.col("row_id").alias("source_row_id"), F.lit("UNCLAIMED_ITC").alias("issue_type"),
        F.col("vendor_name").alias("vendor"), "invoice_number",
        amount(unclaimed_rows, "total_invoice_value").alias("amount"),
        F.lit("In GSTR-2B, not purchase register.").alias("details"),
    )
    return risky, unclaimed


def risky_itc(purchase: DataFrame, gstr2b: DataFrame) -> DataFrame:
    return itc_mismatches(purchase, gstr2b)[0]


def unclaimed_itc(purchase: DataFrame, gstr2b: DataFrame) -> DataFrame:
    return itc_mismatches(purchase, gstr2b)[1]


def gst_reconciliation(purchase: DataFrame, gstr2b: DataFrame) -> DataFrame:
    """Per audit and invoice key: lines and money in each register, and their difference.

    The registers are laid under each other and summed in one aggregate, so an
    invoice repeated on both sides is never paired with itself.
    """
    def lines(df: DataFrame, booked: bool) -> DataFrame:
        return df.select(
            "audit_id", F.coalesce(norm_key(F.col("invoice_number")), F.lit("")).alias("invoice_number"),
            F.coalesce(norm_key(F.col("vendor_gstin")), F.lit("")).alias("vendor_gstin"), F.lit(booked).alias("booked"),
            F.coalesce(amount(df, "total_invoice_value"), F.lit(0)).alias("amount"))

    both = lines(purchase, True).unionByName(lines(gstr2b, False)).join(
        _eligible_audits(purchase, gstr2b), "audit_id", "left_semi")

    def total(side: Column) -> Column:
        return F.sum(F.when(side, F.col("amount")).otherwise(0)).cast("decimal(30,4)")

    booked = F.col("booked")
    sums = both.groupBy("audit_id", "invoice_number", "vendor_gstin").agg(
        F.count_if(booked).alias("purchase_lines"), F.count_if(~booked).alias("gstr2b_lines"),
        total(booked).alias("purchase_amount"), total(~booked).alias("gstr2b_amount"))
    status = (F.when(F.col("gstr2b_lines") == 0, "purchase_only").when(F.col("purchase_lines") == 0, "gstr2b_only")
              .otherwise("matched"))
    return sums.select(
        "audit_id", "invoice_number", "vendor_gstin", status.alias("status"), "purchase_lines", "gstr2b_lines",
        "purchase_amount", "gstr2b_amount",
        (F.col("purchase_amount") - F.col("gstr2b_amount")).cast("decimal(30,4)").alias("difference"))


def excess_itc_claimed(gstr2b: DataFrame, gstr3b: DataFrame) -> DataFrame:
    """Audits whose GSTR-3B claimed credit exceeds the GSTR-2B invoice value total."""
    avail = (gstr2b.groupBy("audit_id")
             .agg(F.max(F.col("total_invoice_value").isNotNull()).alias("ok"),
                  F.sum(amount(gstr2b, "total_invoice_value")).alias("available"))
             .filter("ok"))
    claim = (gstr3b.groupBy("audit_id")
             .agg(F.max(F.col("itc_claimed").isNotNull()).alias("ok"),
                  F.sum(amount(gstr3b, "itc_claimed")).alias("claimed"))
             .filter("ok"))
    both = avail.select("audit_id", "available").join(claim.select("audit_id", "claimed"), "audit_id")
    both = both.filter(F.col("claimed") > F.col("available"))
    c2 = F.bround(F.col("claimed"), 2).cast("decimal(20,2)")
    a2 = F.bround(F.col("available"), 2).cast("decimal(20,2)")
    return both.select(
        "audit_id", F.lit("EXCESS_ITC_CLAIMED").alias("issue_type"),
        F.lit("N/A").alias("vendor"), F.lit("N/A").alias("invoice_number"),
        c2.alias("itc_claimed"), a2.alias("itc_available"),
        F.bround(F.col("claimed") - F.col("available"), 2).cast("decimal(20,2)").alias("amount"),
        F.concat(F.lit("ITC claimed in GSTR-3B (₹"), F.format_number(c2, 2),
                 F.lit(") exceeds ITC available in GSTR-2B (₹"), F.format_number(a2, 2),
                 F.lit(").")).alias("details"),
    )
