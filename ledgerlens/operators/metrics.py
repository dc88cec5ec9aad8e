"""Spend and payment metrics per audit.

Spend metrics are partial aggregates keyed by audit and vendor. Payment timing
is defined over every (payment, invoice) pair of the same vendor, which grows
quadratically per vendor; the metrics here never build those pairs. Invoices
and payments are reduced to one row per (audit, vendor, day) and the pair sums
come from running sums over days, so a vendor with millions of lines costs one
row per calendar day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, AuditRules
from ledgerlens.functions import norm_key, weekend
from ledgerlens.operators.registers import amount, date, gated, with_presence
from ledgerlens.session import ensure_checkpoint_dir

DEC2 = "decimal(20,2)"


def z(c: str):
    """A count column with missing as 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _r2(c):
    return F.bround(c, 2).cast(DEC2)


def _share_pct(part, whole):
    """``part`` as a percentage of ``whole`` with 2 decimals, half-even from the exact quotient."""
    hundredths = part * 10000
    down, rest = F.call_function("div", hundredths, whole), 2 * F.abs(hundredths % whole)
    away = (rest > F.abs(whole)) | ((rest == F.abs(whole)) & (down % 2 != 0))
    step = F.when(away, (F.signum(part) * F.signum(whole)).cast("int")).otherwise(0)
    return ((down + step).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(DEC2)


def _whole_days(days, pairs):
    """Average days per pair, fraction cut off."""
    return F.call_function("div", days, pairs).cast("int")


def _zero2():
    return F.lit(0).cast(DEC2)


def _spend_rows(purchase: DataFrame) -> DataFrame:
    return gated(purchase, ["vendor_name", "total_invoice_value"]).select(
        "audit_id", "vendor_name", amount(purchase, "total_invoice_value").alias("amount"))


def vendor_spend(purchase: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-audit totals with total != 0, per-audit-and-vendor spend)."""
    rows = _spend_rows(purchase)
    totals = rows.groupBy("audit_id").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("total")).filter(
        F.col("total") != 0)
    by_vendor = (rows.filter(F.col("vendor_name").isNotNull())
                 .groupBy("audit_id", "vendor_name").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("spend")))
    return totals, by_vendor


def top_vendors(purchase: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per audit, the top-N vendors by spend with their share of total spend.

    The ranking window runs over vendor-level rows; Spark applies the rank
    limit before the shuffle as well as after, so only N rows per audit and
    task move.
    """
    totals, by_vendor = vendor_spend(purchase)
    ranked = _top_ranked(by_vendor.join(totals, "audit_id", "left_semi"), rules)
    return ranked.join(totals, "audit_id").select(
        "audit_id", F.col("rank").cast("int").alias("rank"), F.col("vendor_name").alias("vendor"),
        _r2(F.col("spend")).alias("spend"),
        _share_pct(F.col("spend"), F.col("total")).alias("share_pct"),
    )


def _top_ranked(by_vendor: DataFrame, rules: AuditRules) -> DataFrame:
    w = Window.partitionBy("audit_id").orderBy(F.col("spend").desc(), F.col("vendor_name").asc())
    return by_vendor.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= rules.top_n)


def vendor_spend_exposure(runs: DataFrame, purchase: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per run: total spend and the share of it held by the top-N vendors."""
    totals, by_vendor = vendor_spend(purchase)
    top_sum = _top_ranked(by_vendor, rules).groupBy("audit_id").agg(
        F.sum("spend").alias("top_spend"), F.count(F.lit(1)).alias("n"))
    out = runs.select("audit_id").join(totals, "audit_id", "left").join(top_sum, "audit_id", "left")
    has = F.col("total").isNotNull()
    return out.select(
        "audit_id",
        F.when(has, _r2(F.col("total"))).otherwise(_zero2()).alias("total_spend"),
        F.when(has, _r2(F.coalesce("top_spend", F.lit(0)))).otherwise(_zero2()).alias("top_spend"),
        F.when(has, F.coalesce("n", F.lit(0))).otherwise(0).cast("int").alias("top_vendor_count"),
        F.when(has, _share_pct(F.coalesce("top_spend", F.lit(0)), F.col("total"))).otherwise(_zero2())
        .alias("concentration_pct"),
    )


def invoice_quality_score(runs: DataFrame, purchase: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per run: share of purchase lines linked to a PO, as a score and grade."""
    counts = purchase.groupBy("audit_id").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(F.upper(F.col("has_po")).isin("YES", "Y")).alias("po_linked"),
    )
    out = runs.select("audit_id").join(counts, "audit_id", "left")
    total = F.coalesce(F.col("total_invoices"), F.lit(0))
    linked = F.coalesce(F.col("po_linked"), F.lit(0))
    exact = linked.cast("decimal(38,10)") * 100 / total.cast("decimal(38,10)")
    score = F.when(total > 0, F.bround(exact, 0)).otherwise(0).cast("int")
    grade = F.when(total == 0, F.lit(rules.grade_empty))
    for cut, letter in rules.grade_cuts:
        grade = grade.when(score >= cut, F.lit(letter))
    grade = grade.otherwise(F.lit(rules.grade_floor))
    return out.select("audit_id", total.cast("bigint").alias("total_invoices"),
                      linked.cast("bigint").alias("po_linked"), score.alias("score"), grade.alias("grade"))


def monthly_spend_trend(purchase: DataFrame) -> DataFrame:
    """Per audit and calendar month with dated invoices, the exact spend."""
    rows = gated(purchase, ["invoice_date", "total_invoice_value"]).select(
        "audit_id", date(purchase, "invoice_date").alias("d"),
        amount(purchase, "total_invoice_value").alias("amount")).filter(F.col("d").isNotNull())
    return rows.groupBy("audit_id", F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(30,4)").alias("spend"))


def dated_invoices(purchase: DataFrame) -> DataFrame:
    return purchase.select("audit_id", F.col("row_id").alias("purchase_row_id"), "vendor_name",
                           date(purchase, "invoice_date").alias("invoice_date")).filter(
        F.col("invoice_date").isNotNull() & F.col("vendor_name").isNotNull())


def dated_payments(tds: DataFrame) -> DataFrame:
    return tds.select("audit_id", F.col("row_id").alias("tds_row_id"), "vendor_name",
                      date(tds, "payment_date").alias("payment_date")).filter(
        F.col("payment_date").isNotNull())


def _parts(wanted, rows):
    """Number of groups to cut ``rows`` rows into: at least one, and none empty by design."""
    return F.least(rows, F.greatest(F.lit(1), F.ceil(wanted))).cast("int")


def _part_of(row_id: str, parts: str):
    return F.pmod(F.xxhash64(row_id), F.col(parts)).cast("int")


def _every_part(parts: str):
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def payment_invoice_pairs(purchase: DataFrame, tds: DataFrame, pairs_per_task: int = 1_000_000,
                          partitions: int | None = None) -> DataFrame:
    """Every payment paired with every dated invoice of the same raw vendor name.

    This is the pair table itself, for review and export; its size is the sum
    over vendors of payments x invoices, and one vendor of one audit may hold
    most of it. Such a vendor's pairs form a grid that is cut on both sides:
    its invoices fall into some groups and its payments into others, so that a
    cell holds about ``pairs_per_task`` pairs. Every row is copied along its
    side of the grid only, which keeps the copies near the square root of the
    number of cells. There are as many partitions as the pairs of all vendors
    need. The metrics below never build this table.
    """
    ensure_checkpoint_dir(purchase.sparkSession)
    inv = dated_invoices(purchase)
    pay = dated_payments(tds).filter(F.col("vendor_name").isNotNull())
    keys = ["audit_id", "vendor_name"]
    counts = (inv.groupBy(*keys).agg(F.count(F.lit(1)).alias("i"))
              .join(pay.groupBy(*keys).agg(F.count(F.lit(1)).alias("p")), keys)
              .withColumn("pairs", F.col("i").cast("double") * F.col("p")))
    cells = F.greatest(F.lit(1.0), F.col("pairs") / pairs_per_task)
    grid = counts.select(
        *keys, "pairs", _parts(F.sqrt(cells * F.col("i") / F.col("p")), F.col("i")).alias("inv_parts"),
        _parts(F.sqrt(cells * F.col("p") / F.col("i")), F.col("p")).alias("pay_parts")).checkpoint()
    if partitions is None:
        total = grid.agg(F.sum("pairs")).first()[0] or 0
        partitions = max(int(purchase.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                         int(total // pairs_per_task) + 1)
    inv_s = (inv.join(grid, keys).withColumn("inv_part", _part_of("purchase_row_id", "inv_parts"))
             .withColumn("pay_part", _every_part("pay_parts")).drop("pairs", "inv_parts", "pay_parts"))
    pay_s = (pay.join(grid, keys).withColumn("pay_part", _part_of("tds_row_id", "pay_parts"))
             .withColumn("inv_part", _every_part("inv_parts")).drop("pairs", "inv_parts", "pay_parts"))
    on = [*keys, "inv_part", "pay_part"]
    pairs = pay_s.repartition(partitions, *on).join(inv_s.repartition(partitions, *on), on)
    return pairs.select(
        "audit_id", "tds_row_id", "purchase_row_id", "vendor_name", "payment_date", "invoice_date",
        F.datediff("payment_date", "invoice_date").cast("int").alias("lag_days"),
        weekend(F.col("payment_date")).alias("weekend"),
    )


def _daily(purchase: DataFrame, tds: DataFrame) -> DataFrame:
    """One row per (audit, vendor, day): invoices i and payments p on that day."""
    inv = dated_invoices(purchase).select("audit_id", "vendor_name", F.col("invoice_date").alias("d"),
                                          F.lit(1).alias("i"), F.lit(0).alias("p"))
    pay = dated_payments(tds).filter(F.col("vendor_name").isNotNull()).select(
        "audit_id", "vendor_name", F.col("payment_date").alias("d"), F.lit(0).alias("i"), F.lit(1).alias("p"))
    return inv.unionByName(pay).groupBy("audit_id", "vendor_name", "d").agg(
        F.sum("i").cast("bigint").alias("i"), F.sum("p").cast("bigint").alias("p"))


def vendor_pair_stats(purchase: DataFrame, tds: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per (audit, vendor): pair counts and lag sums without building pairs.

    Over a vendor's days in order, with ``inv_upto`` the running invoice count,
    ``inv_day_sum`` the running sum of invoice day numbers, ``inv_late`` the
    invoice count at least ``late_after_days + 1`` days back and ``inv_all``
    the vendor's invoice total, a day with p payments contributes p*inv_upto
    valid pairs, p*(day*inv_upto - inv_day_sum) lag days, p*inv_late late pairs
    and p*inv_all pairs (weekend pairs on Saturdays and Sundays). Each window
    partition holds at most one row per calendar day.
    """
    daily = _daily(purchase, tds).withColumn("day", F.datediff("d", F.lit("1970-01-01")).cast("bigint"))
    w = Window.partitionBy("audit_id", "vendor_name").orderBy("day")
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    late = w.rangeBetween(Window.unboundedPreceding, -(rules.late_after_days + 1))
    whole = Window.partitionBy("audit_id", "vendor_name")
    daily = (daily.withColumn("inv_upto", F.sum("i").over(upto))
             .withColumn("inv_day_sum", F.sum(F.col("i") * F.col("day")).over(upto))
             .withColumn("inv_late", F.coalesce(F.sum("i").over(late), F.lit(0)))
             .withColumn("inv_all", F.sum("i").over(whole)))
    pay = daily.filter(F.col("p") > 0)
    return pay.groupBy("audit_id", "vendor_name").agg(
        F.sum(F.col("p") * F.col("inv_all")).alias("pairs"),
        F.sum(F.col("p") * F.col("inv_upto")).alias("valid_pairs"),
        F.sum(F.col("p") * (F.col("day") * F.col("inv_upto") - F.col("inv_day_sum"))).alias("total_lag_days"),
        F.sum(F.col("p") * F.col("inv_late")).alias("late_payments"),
        F.sum(F.when(weekend(F.col("d")), F.col("p") * F.col("inv_all")).otherwise(0)).alias("weekend_payments"),
    )


def _payment_days(tds: DataFrame, rules: AuditRules) -> DataFrame:
    """Per audit: dated payments and the days with at least the bulk threshold of them."""
    per_day = dated_payments(tds).groupBy("audit_id", "payment_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("audit_id").agg(
        F.sum("n").alias("dated_payments"),
        F.count_if(F.col("n") >= rules.bulk_payments_per_day).alias("bulk"))


def _audits_with_pairs(purchase: DataFrame, tds: DataFrame) -> DataFrame:
    """Audits where some vendor has both a dated invoice and a dated payment."""
    keys = ["audit_id", "vendor_name"]
    inv = dated_invoices(purchase).select(*keys).distinct()
    pay = dated_payments(tds).filter(F.col("vendor_name").isNotNull()).select(*keys).distinct()
    return inv.join(pay, keys).select("audit_id").distinct().withColumn("has_pairs", F.lit(True))


def bulk_payment_days(runs: DataFrame, purchase: DataFrame, tds: DataFrame,
                      rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per run: dated payments and days with at least the bulk threshold of them
    (0 when the audit has no payment/invoice pairs)."""
    out = (runs.select("audit_id").join(_payment_days(tds, rules), "audit_id", "left")
           .join(_audits_with_pairs(purchase, tds), "audit_id", "left"))
    return out.select(
        "audit_id", F.coalesce("dated_payments", F.lit(0)).cast("bigint").alias("dated_payments"),
        F.when(F.coalesce("has_pairs", F.lit(False)), F.coalesce("bulk", F.lit(0))).otherwise(0)
        .cast("bigint").alias("bulk_payment_days"))


def payment_patterns(runs: DataFrame, purchase: DataFrame, tds: DataFrame,
                     rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per run: pair counts, average days to pay, late, weekend and bulk counts."""
    stats = vendor_pair_stats(purchase, tds, rules).groupBy("audit_id").agg(
        *[F.sum(c).alias(c) for c in ["pairs", "valid_pairs", "total_lag_days", "late_payments", "weekend_payments"]])
    days = _payment_days(tds, rules).select("audit_id", "bulk")
    out = runs.select("audit_id").join(stats, "audit_id", "left").join(days, "audit_id", "left")
    return out.select(
        "audit_id", z("pairs").alias("pairs"), z("valid_pairs").alias("valid_pairs"),
        z("total_lag_days").alias("total_lag_days"),
        F.when(z("valid_pairs") > 0, _whole_days(z("total_lag_days"), z("valid_pairs"))).alias("avg_payment_days"),
        z("late_payments").alias("late_payments"), z("weekend_payments").alias("weekend_payments"),
        F.when(z("pairs") > 0, z("bulk")).otherwise(0).cast("bigint").alias("bulk_payment_days"),
    )


def vendor_payment_profile(purchase: DataFrame, tds: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per audit and purchase vendor: invoices, spend, payments, paid and timing."""
    p = with_presence(purchase)
    t = with_presence(tds)
    inv = (p.filter(F.col("vendor_name").isNotNull())
           .groupBy("audit_id", "vendor_name")
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.sum(amount(p, "total_invoice_value")).alias("spend_raw"),
                F.max("has_total_invoice_value").alias("has_total_invoice_value")))
    pay = (t.filter(F.col("vendor_name").isNotNull())
           .groupBy("audit_id", "vendor_name")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum(amount(t, "amount_paid")).alias("paid_raw"),
                F.max("has_amount_paid").alias("has_amount_paid")))
    stats = vendor_pair_stats(purchase, tds, rules)
    out = inv.join(pay, ["audit_id", "vendor_name"], "left").join(stats, ["audit_id", "vendor_name"], "left")
    return out.select(
        "audit_id", "vendor_name", F.col("invoices").cast("bigint").alias("invoices"),
        F.when(F.col("has_total_invoice_value"), _r2(F.coalesce("spend_raw", F.lit(0)))).alias("spend"),
        z("payments").alias("payments"),
        F.when(F.coalesce("has_amount_paid", F.lit(False)) & (z("payments") > 0),
               _r2(F.coalesce("paid_raw", F.lit(0)))).alias("paid"),
        z("pairs").alias("pairs"), z("valid_pairs").alias("valid_pairs"),
        F.when(z("valid_pairs") > 0, _whole_days(z("total_lag_days"), z("valid_pairs"))).alias("avg_payment_days"),
        z("late_payments").alias("late_payments"),
    )


def lag_histogram(purchase: DataFrame, tds: DataFrame) -> DataFrame:
    """Per audit and non-negative lag in days, the number of pairs with that lag.

    Built from day-level counts: a vendor's payment days are joined to its
    invoice days, so the work is bounded by days x days per vendor rather than
    payments x invoices.
    """
    daily = _daily(purchase, tds)
    inv = daily.filter("i > 0").select("audit_id", "vendor_name", F.col("d").alias("inv_d"), "i")
    pay = daily.filter("p > 0").select("audit_id", "vendor_name", F.col("d").alias("pay_d"), "p")
    j = pay.join(inv, ["audit_id", "vendor_name"]).withColumn("lag", F.datediff("pay_d", "inv_d"))
    return j.filter(F.col("lag") >= 0).groupBy("audit_id", "lag").agg(
        F.sum(F.col("p") * F.col("i")).alias("n"))


def payment_lag_quantiles(runs: DataFrame, purchase: DataFrame, tds: DataFrame) -> DataFrame:
    """Per run: median and 90th percentile of non-negative payment lags.

    Exact nearest-rank quantiles (rank ceil(q*n)) from the lag histogram.
    """
    hist = lag_histogram(purchase, tds)
    w = Window.partitionBy("audit_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("audit_id")))
    r50 = F.ceil(F.col("total") * F.lit(0.5))
    r90 = F.ceil(F.col("total") * F.lit(0.9))
    q = cum.groupBy("audit_id").agg(
        F.max("total").alias("valid_pairs"),
        F.min(F.when(F.col("cum") >= r50, F.col("lag"))).alias("p50"),
        F.min(F.when(F.col("cum") >= r90, F.col("lag"))).alias("p90"),
    )
    out = runs.select("audit_id").join(q, "audit_id", "left")
    return out.select("audit_id", F.coalesce("valid_pairs", F.lit(0)).cast("bigint").alias("valid_pairs"),
                      F.col("p50").cast("int").alias("p50_lag_days"), F.col("p90").cast("int").alias("p90_lag_days"))


def platform_vendor_reach(purchase: DataFrame) -> DataFrame:
    """Across all audits, per normalised GSTIN: audits, invoices, spend, name spellings."""
    rows = purchase.select("audit_id", "vendor_name", norm_key(F.col("vendor_gstin")).alias("gstin"),
                           amount(purchase, "total_invoice_value").alias("amount")).filter("gstin != ''")
    # Lines are summed first, so the distinct counts below see one row per audit and spelling.
    names = rows.groupBy("gstin", "audit_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    return names.groupBy("gstin").agg(
        F.countDistinct("audit_id").alias("audits"), F.sum("n").alias("invoices"), _r2(F.sum("amount")).alias("spend"),
        F.countDistinct("vendor_name").alias("name_spellings"))
