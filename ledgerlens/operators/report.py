"""Per-audit scorecard and report data assembled from the metric tables.

Every input is one row per audit (or a handful per audit: months, top vendors,
categories), so the nested lists are bounded per audit and the joins are on
``audit_id`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_scorecard(runs: DataFrame, exposure: DataFrame, quality: DataFrame, patterns: DataFrame,
                    risk: DataFrame, findings: DataFrame, tagged: DataFrame) -> DataFrame:
    counts = findings.groupBy("audit_id").agg(F.count(F.lit(1)).alias("finding_count"))
    repeats = tagged.groupBy("audit_id").agg(F.count_if("is_repeat").alias("repeat_count"))
    out = (runs.select("audit_id", "user_id", "company_name", "audit_period")
           .join(exposure.select("audit_id", "total_spend", "concentration_pct"), "audit_id", "left")
           .join(quality.select("audit_id", "score", "grade"), "audit_id", "left")
           .join(patterns.select("audit_id", "avg_payment_days", "late_payments", "weekend_payments",
                                 "bulk_payment_days"), "audit_id", "left")
           .join(risk.select("audit_id", "total_exposure"), "audit_id", "left")
           .join(counts, "audit_id", "left").join(repeats, "audit_id", "left"))
    return out.select(
        "audit_id", "user_id", "company_name", "audit_period", "total_spend", "concentration_pct", "score",
        "grade", "avg_payment_days", "late_payments", "weekend_payments", "bulk_payment_days", "total_exposure",
        F.coalesce("finding_count", F.lit(0)).cast("bigint").alias("finding_count"),
        F.coalesce("repeat_count", F.lit(0)).cast("bigint").alias("repeat_count"))


def artifact_name(user_id, audit_id, company) -> F.Column:
    """Report artifact name: user_<uid>/<aid>/<company>_<aid>, spaces as '_'."""
    return F.concat(F.lit("user_"), user_id.cast("string"), F.lit("/"), audit_id.cast("string"), F.lit("/"),
                    F.replace(company, F.lit(" "), F.lit("_")), F.lit("_"), audit_id.cast("string"))


def audit_report_dataset(runs: DataFrame, scorecard: DataFrame, exposure: DataFrame, patterns: DataFrame,
                         risk: DataFrame, trend: DataFrame, top: DataFrame, summaries: DataFrame,
                         tagged: DataFrame) -> DataFrame:
    """One row per audit with everything its report shows.

    Findings stay in their own table (they are unbounded per audit); the report
    row carries their counts per issue type.
    """
    trend_l = trend.groupBy("audit_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "spend"))).alias("monthly_spend"))
    top_l = top.groupBy("audit_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vendor", "spend", "share_pct"))).alias("top_vendors"))
    sum_l = summaries.groupBy("audit_id").agg(
        F.array_sort(F.collect_list(F.struct("category", "finding_count", "headline_amount", "has_issues",
                                             "summary"))).alias("summaries"))
    issues = tagged.groupBy("audit_id", "issue_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_repeat").alias("repeats"))
    issues_l = issues.groupBy("audit_id").agg(
        F.array_sort(F.collect_list(F.struct("issue_type", "n", "repeats"))).alias("findings_by_type"))
    base = runs.select("audit_id", "user_id", "company_name", "audit_period", "requested_at")
    out = (base.join(scorecard.select("audit_id", "score", "grade", "finding_count", "repeat_count"), "audit_id", "left")
           .join(exposure.select("audit_id", "total_spend", "top_spend", "top_vendor_count", "concentration_pct"),
                 "audit_id", "left")
           .join(patterns, "audit_id", "left")
           .join(risk, "audit_id", "left")
           .join(trend_l, "audit_id", "left").join(top_l, "audit_id", "left")
           .join(sum_l, "audit_id", "left").join(issues_l, "audit_id", "left"))
    return out.select(
        "audit_id", "user_id", "company_name", "audit_period",
        F.date_format("requested_at", "dd MMMM yyyy").alias("report_date"),
        F.struct("total_spend", "top_spend", "top_vendor_count", "concentration_pct").alias("spend"),
        F.struct("score", "grade").alias("invoice_quality"),
        F.struct("pairs", "valid_pairs", "avg_payment_days", "late_payments", "weekend_payments",
                 "bulk_payment_days").alias("payment_patterns"),
        F.struct("critical", "high", "medium", "opportunity", "tds_liability", "total_exposure").alias("risk"),
        F.coalesce("monthly_spend", F.array()).alias("monthly_spend"),
        F.coalesce("top_vendors", F.array()).alias("top_vendors"),
        "summaries",
        F.coalesce("findings_by_type", F.array()).alias("findings_by_type"),
        "finding_count", "repeat_count",
        artifact_name(F.col("user_id"), F.col("audit_id"), F.col("company_name")).alias("artifact"),
    )
