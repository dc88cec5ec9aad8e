"""Audit history: fingerprints, repeat tagging and the stored-history views.

History is three tables: ``users``, ``audits`` (one row per stored audit) and
``audit_findings`` (one row per stored finding, details as JSON text).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, AuditRules
from ledgerlens.functions import amount_text, fingerprint, json_number_text
from ledgerlens.functions.dates import utc_format
from ledgerlens.operators.ranking import position_in_group
from ledgerlens.functions.details import (decoded_text, get_number, get_text, parse_object, raw_number_token,
                                          vendor_is_nan)


def _tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def finding_fingerprint(company: Column) -> Column:
    """Fingerprint of a wide finding row: company, type, vendor, invoice, amount.

    An unclaimed-ITC finding without a vendor is written with 'nan', as stored
    history has it.
    """
    vendor = F.when((F.col("issue_type") == "UNCLAIMED_ITC") & F.col("vendor").isNull(), F.lit("nan")).otherwise(
        F.col("vendor"))
    return fingerprint(company, F.col("issue_type"), vendor, F.col("invoice_number"), amount_text(F.col("amount")))


def stored_with_audit(audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """Stored findings with their audit's user, company and timestamp."""
    a = audits.select(F.col("id").alias("audit_id"), "user_id", "company_name",
                      F.col("timestamp").alias("audit_ts"))
    return audit_findings.join(a, "audit_id")


def tag_repeats(findings: DataFrame, runs: DataFrame, audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """Fingerprint each finding and count its earlier occurrences.

    A finding's past occurrences are the stored finding rows with the same
    fingerprint of audits of the same user and company stamped before the run
    was requested, plus the findings of earlier runs (by requested_at, then
    audit_id) of the same user and company in this batch. Copies inside one
    audit never count. Stored rows of the batch's own audits are ignored, so a
    rerun never counts its own earlier output.

    Stored and new counts lie in one table in order of time, and a running sum
    over each fingerprint gives every run what came before it. At the same
    instant runs come first, as only earlier stored rows count.
    """
    r = runs.select("audit_id", "user_id", "company_name", "requested_at")
    f = findings.join(F.broadcast(r), "audit_id").withColumn("fingerprint", finding_fingerprint(F.col("company_name")))
    keys = ["user_id", "company_name", "fingerprint"]
    of_companies = audits.filter(F.col("timestamp").isNotNull()).join(
        r.select("user_id", "company_name").distinct(), ["user_id", "company_name"], "left_semi")
    stored = (stored_with_audit(of_companies, audit_findings.filter(F.col("fingerprint").isNotNull()))
              .join(r.select("audit_id"), "audit_id", "left_anti")
              .groupBy(*keys, F.col("audit_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"is_stored": F.lit(True), "audit_id": F.lit(None).cast("bigint")}))
    new = (f.groupBy(*keys, F.col("requested_at").alias("at"), "audit_id").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("is_stored", F.lit(False)))
    before = (Window.partitionBy(*keys).orderBy("at", "is_stored", "audit_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    # Only repeats are joined to the findings: most have no earlier occurrence.
    past = (new.unionByName(stored).withColumn("past", F.sum("n").over(before))
            .filter("NOT is_stored AND past > 0").select("audit_id", "fingerprint", "past"))
    out = f.join(past, ["audit_id", "fingerprint"], "left").withColumn("past_occurrences", F.coalesce("past", F.lit(0)))
    return out.select(*[c for c in findings.columns], "fingerprint", "past_occurrences",
                      (F.col("past_occurrences") > 0).alias("is_repeat"))


def details_json(findings: DataFrame) -> Column:
    """The stored JSON of a finding: its fields without history tags, nulls left out."""
    def num(c: str) -> Column:
        return F.col(c).cast("double").alias(c)

    return F.to_json(F.struct(
        "issue_type", "vendor", "invoice_number", num("amount"), "count", "section",
        num("amount_paid"), num("expected_tds"), num("tds_deducted"), "details"))


def fingerprint_history_counts(audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """Stored finding rows per (user, company, fingerprint)."""
    s = stored_with_audit(audits, audit_findings).filter(F.col("fingerprint").isNotNull())
    return s.groupBy("user_id", "company_name", "fingerprint").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("audit_id").alias("audits_seen"),
        F.max("audit_ts").alias("last_seen"))


def parsed_details(audit_findings: DataFrame) -> DataFrame:
    """Stored findings with details decoded into typed columns.

    Twice-encoded text is unwrapped, a bare NaN reads as null, and rows that do
    not decode to a JSON object keep null fields and an error message.
    """
    text = decoded_text(F.col("details"))
    df = audit_findings.withColumn("_text", text).withColumn("_v", parse_object(F.col("_text")))
    ok = F.col("_v").isNotNull()
    v = F.col("_v")
    return df.select(
        "*", ok.alias("parse_ok"),
        get_text(v, "vendor").alias("vendor"), get_text(v, "invoice_number").alias("invoice_number"),
        get_number(v, "amount").alias("amount"), get_number(v, "count", "bigint").alias("count"),
        get_text(v, "section").alias("section"), get_number(v, "amount_paid").alias("amount_paid"),
        get_number(v, "expected_tds").alias("expected_tds"), get_number(v, "tds_deducted").alias("tds_deducted"),
        get_text(v, "details").alias("details_text"),
        F.when(~ok, F.when(F.col("details").isNull(), F.lit("details are missing"))
               .otherwise(F.lit("details are not a JSON object"))).alias("error"),
    )


PARSED_COLUMNS = ["parse_ok", "vendor", "invoice_number", "amount", "count", "section", "amount_paid",
                  "expected_tds", "tds_deducted", "details_text", "error"]


def findings_details_parsed(audit_findings: DataFrame) -> DataFrame:
    p = parsed_details(audit_findings)
    return p.select("id", "audit_id", "issue_type", *PARSED_COLUMNS)


def fingerprint_backfill(audit_findings: DataFrame, audits: DataFrame) -> DataFrame:
    """Recompute every stored fingerprint from its details and its audit's company.

    Rows whose details do not parse, are not an object or carry a NaN vendor
    keep their stored value. Each step is its own projection so the parsed
    object and the new fingerprint are computed once per row. All stored
    columns are carried along, ``fingerprint`` with its new value.
    """
    a = audits.select(F.col("id").alias("audit_id"), "company_name")
    df = audit_findings.join(a, "audit_id", "left").withColumn("_text", decoded_text(F.col("details")))
    df = df.withColumn("_v", parse_object(F.col("_text")))
    v = F.col("_v")
    df = df.select(
        "*",
        get_text(v, "vendor").alias("_vendor"),
        get_text(v, "invoice_number").alias("_invoice"),
        F.when(get_number(v, "amount").isNotNull(),
               json_number_text(raw_number_token(F.col("_text"), "amount"))).alias("_amount"),
        (v.isNotNull() & ~vendor_is_nan(F.col("_text"))).alias("_usable"))
    df = df.withColumn("_new", F.when(F.col("_usable"), fingerprint(
        F.col("company_name"), F.col("issue_type"), F.col("_vendor"), F.col("_invoice"), F.col("_amount")))
        .otherwise(F.col("fingerprint")))
    old, new = F.col("fingerprint"), F.col("_new")
    return df.select(
        *[new.alias(c) if c == "fingerprint" else F.col(c) for c in audit_findings.columns],
        old.alias("fingerprint_old"), (~old.eqNullSafe(new)).alias("changed"), (~F.col("_usable")).alias("failed"))


def findings_export(audit_findings: DataFrame, audits: DataFrame) -> DataFrame:
    """Every stored finding flat, details keys as columns, for per-audit export."""
    p = parsed_details(audit_findings)
    a = audits.select(F.col("id").alias("audit_id"), "user_id")
    return p.join(a, "audit_id", "left").select(
        F.col("id").alias("finding_id"), "audit_id", "user_id", "issue_type",
        F.col("is_repeat").alias("is_repeat_issue"),
        utc_format(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss", _tz(audit_findings)).alias("timestamp"),
        "vendor", "invoice_number", "amount", "count", "section", "amount_paid", "expected_tds", "tds_deducted",
        "details_text", "error")


def user_audit_history(audits: DataFrame, user_id: int | None = None) -> DataFrame:
    """Each user's audits newest first, with their position in that list."""
    a = audits if user_id is None else audits.filter(F.col("user_id") == F.lit(user_id))
    ranked = position_in_group(a, ["user_id"], [F.col("timestamp").desc_nulls_last(), F.col("id").desc()])
    return ranked.select("user_id", F.col("id").alias("audit_id"), "company_name", "timestamp", "report_url",
                         "position")


def audit_findings_view(audit_findings: DataFrame, audits: DataFrame, user_id: int | None = None,
                        audit_id: int | None = None) -> DataFrame:
    """An owner's findings of an audit, newest first, with details parsed.

    With both parameters only that owned audit is shown (nothing when the user
    does not own it); without them every audit with its owner.
    """
    a = audits.select(F.col("id").alias("audit_id"), "user_id")
    if user_id is not None:
        a = a.filter(F.col("user_id") == F.lit(user_id))
    if audit_id is not None:
        a = a.filter(F.col("audit_id") == F.lit(audit_id))
    f = audit_findings if audit_id is None else audit_findings.filter(F.col("audit_id") == F.lit(audit_id))
    p = parsed_details(f).join(a, "audit_id").select(
        "id", "audit_id", "user_id", "issue_type", "is_repeat", "timestamp", "vendor", "invoice_number", "amount",
        "parse_ok", "error")
    return position_in_group(p, ["audit_id"], [F.col("timestamp").desc_nulls_last(), F.col("id").desc()])


def latest_audit_per_user(audits: DataFrame) -> DataFrame:
    """Newest audit of each user: by timestamp, largest id on ties."""
    return audits.groupBy("user_id").agg(
        F.max("timestamp").alias("latest_timestamp"),
        F.max(F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("id")))["id"].alias(
            "latest_audit_id"),
        F.count(F.lit(1)).alias("audit_count"))


def _instant(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.to_timestamp(F.lit(str(as_of)))


def subscription_status(users: DataFrame, as_of) -> DataFrame:
    """Whether paid access is active at ``as_of`` (strictly later expiry)."""
    active = F.coalesce(F.col("access_valid_until") > _instant(as_of), F.lit(False))
    return users.select("id", "email", "access_valid_until", active.alias("active"))


def reminder_recipients(users: DataFrame, audits: DataFrame, as_of, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Active subscribers who never audited or whose latest audit is over the idle period old."""
    now = _instant(as_of)
    last = audits.filter(F.col("timestamp").isNotNull()).groupBy("user_id").agg(
        F.max("timestamp").alias("last_audit_at"))
    active = subscription_status(users, as_of).filter("active").select(F.col("id").alias("user_id"), "email")
    cutoff = now - F.expr(f"INTERVAL {int(rules.idle_days)} DAYS")
    return active.join(last, "user_id", "left").filter(
        F.col("last_audit_at").isNull() | (F.col("last_audit_at") < cutoff)).select(
        "user_id", "email", "last_audit_at")


def platform_metrics(users: DataFrame, audits: DataFrame, audit_findings: DataFrame, as_of) -> DataFrame:
    """Exactly one row of platform totals (three one-row aggregates joined)."""
    u = users.agg(F.count(F.lit(1)).alias("total_users"),
                  F.count_if(F.coalesce(F.col("access_valid_until") > _instant(as_of), F.lit(False)))
                  .alias("active_subscriptions"))
    a = audits.agg(F.count(F.lit(1)).alias("total_audits_run"))
    f = audit_findings.agg(F.count(F.lit(1)).alias("total_findings_identified"))
    return u.crossJoin(a).crossJoin(f).select(
        "total_users", "total_audits_run", "total_findings_identified",
        F.col("active_subscriptions").cast("bigint").alias("active_subscriptions"))


def recurring_findings(audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """Fingerprints present in two or more audits of the same user and company."""
    s = stored_with_audit(audits, audit_findings).filter(F.col("fingerprint").isNotNull())
    grp = ["user_id", "company_name"]
    latest = audits.groupBy(*grp).agg(
        F.max(F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("id")))["id"].alias("latest_id"))
    agg = s.groupBy(*grp, "fingerprint").agg(
        F.countDistinct("audit_id").alias("audits_seen"), F.count(F.lit(1)).alias("occurrences"),
        F.min("audit_ts").alias("first_seen"), F.max("audit_ts").alias("last_seen"))
    agg = agg.filter(F.col("audits_seen") >= 2)
    in_latest = s.join(latest, grp).filter(F.col("audit_id") == F.col("latest_id")).select(
        *grp, "fingerprint").distinct().withColumn("in_latest", F.lit(True))
    return agg.join(in_latest, [*grp, "fingerprint"], "left").select(
        *grp, "fingerprint", "audits_seen", "occurrences", "first_seen", "last_seen",
        F.coalesce("in_latest", F.lit(False)).alias("in_latest"))


def findings_since_last_audit(audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """What changed between each audit and the company's previous one.

    Findings are counted once per audit and fingerprint. Each count stands for
    its own audit and, as the previous state, for the audit that follows.
    """
    company = ["user_id", "company_name"]
    numbered = position_in_group(audits.filter(F.col("timestamp").isNotNull()).select("id", "timestamp", *company),
                                 company, [F.col("timestamp"), F.col("id")])
    previous = numbered.select(*company, (F.col("position") + 1).alias("position"), F.col("id").alias("previous_audit_id"))
    compared = numbered.join(previous, [*company, "position"]).select(
        F.col("id").alias("audit_id"), *company, "previous_audit_id")
    counts = audit_findings.filter(F.col("fingerprint").isNotNull()).groupBy("audit_id", "fingerprint").agg(
        F.count(F.lit(1)).alias("n"))
    here = counts.join(compared, "audit_id").withColumns({"findings": F.col("n"), "previous_findings": F.lit(0)})
    there = (counts.withColumnRenamed("audit_id", "previous_audit_id").join(compared, "previous_audit_id")
             .withColumns({"findings": F.lit(0), "previous_findings": F.col("n")}))
    out = here.unionByName(there).groupBy("audit_id", "fingerprint", *company, "previous_audit_id").agg(
        F.sum("findings").alias("findings"), F.sum("previous_findings").alias("previous_findings"))
    change = (F.when(F.col("previous_findings") == 0, "new").when(F.col("findings") == 0, "gone").otherwise("open"))
    return out.select("audit_id", "fingerprint", *company, "previous_audit_id", change.alias("change"), "findings",
                      "previous_findings")


def monthly_repeat_rate(audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """Stored findings per month of their audit and the share flagged as repeats."""
    s = stored_with_audit(audits, audit_findings).filter(F.col("audit_ts").isNotNull())
    m = s.groupBy(utc_format(F.col("audit_ts"), "yyyy-MM", _tz(audits)).alias("month")).agg(
        F.count(F.lit(1)).alias("findings"), F.count_if(F.coalesce("is_repeat", F.lit(False))).alias("repeats"),
        F.countDistinct("audit_id").alias("audits"))
    return m.select("month", "findings", F.col("repeats").cast("bigint").alias("repeats"),
                    (F.col("repeats") / F.col("findings")).cast("double").alias("repeat_share"), "audits")


def audit_issue_counts(audits: DataFrame, audit_findings: DataFrame) -> DataFrame:
    """Per stored audit and issue type: findings, repeats, money and unparsed rows."""
    p = parsed_details(audit_findings)
    a = audits.select(F.col("id").alias("audit_id"), "user_id", "company_name")
    agg = p.groupBy("audit_id", "issue_type").agg(
        F.count(F.lit(1)).alias("findings"), F.count_if(F.coalesce("is_repeat", F.lit(False))).alias("repeats"),
        F.sum("amount").alias("amount_total"), F.count_if(~F.col("parse_ok")).alias("unparsed"))
    return agg.join(a, "audit_id", "left").select(
        "audit_id", "issue_type", "user_id", "company_name", "findings",
        F.col("repeats").cast("bigint").alias("repeats"), F.col("amount_total").cast("double").alias("amount_total"),
        F.col("unparsed").cast("bigint").alias("unparsed"))
