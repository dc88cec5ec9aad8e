"""Storing audits, tagging against stored history, and reading stored details."""

import datetime as dt
import json


import golden
from ledgerlens.operators import history as hist
from ledgerlens.operators.audit import all_findings
from ledgerlens.plans.store import store_audit_results

FINDINGS_SCHEMA = ("id bigint, audit_id bigint, issue_type string, details string, fingerprint string, "
                   "is_repeat boolean, timestamp timestamp")


def _tagged(spark, reg, runs, audits, stored):
    return hist.tag_repeats(all_findings(reg), runs, audits, stored)


def test_store_is_idempotent_and_history_tags_next_audit(spark, tmp_path):
    reg = golden.registers(spark, audit_ids=(21,))
    runs = golden.runs(spark, [(21, 7, "Demo", 1)])
    audits, stored = golden.empty_history(spark)
    tagged = _tagged(spark, reg, runs, audits, stored)
    out = str(tmp_path / "history")
    first = store_audit_results(tagged, runs, out, "b1").collect()
    again = store_audit_results(tagged, runs, out, "b1").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    h_find = spark.read.parquet(f"{out}/audit_findings").drop("batch_id")
    h_aud = spark.read.parquet(f"{out}/audits").drop("batch_id")
    assert h_find.count() == 10 and h_aud.count() == 1
    assert h_find.select("id").distinct().count() == 10
    # Stored details are the finding without history tags, nulls left out.
    d = json.loads(h_find.filter("issue_type = 'DUPLICATE_INVOICE'").first().details)
    assert d == {"issue_type": "DUPLICATE_INVOICE", "vendor": "Acme", "invoice_number": "INV-1", "amount": 1180.0,
                 "count": 2, "details": "Found 2 instances."}
    # An identical later audit of the same company is all repeats.
    reg2 = golden.registers(spark, audit_ids=(22,))
    runs2 = golden.runs(spark, [(22, 7, "Demo", 5)])
    t2 = _tagged(spark, reg2, runs2, h_aud, h_find)
    assert t2.filter("NOT is_repeat").count() == 0
    # The same batch tagged against history holding its own output counts nothing twice.
    again_tagged = _tagged(spark, reg, runs, h_aud, h_find)
    assert sorted(r.past_occurrences for r in again_tagged.collect()) == sorted(
        r.past_occurrences for r in tagged.collect())


def _stored(spark, rows):
    # Made-up stored findings, some deliberately malformed.
    ts = dt.datetime(2024, 1, 5, 10, 0, 0)
    return spark.createDataFrame([(i, 1, t, d, fp, False, ts) for i, (t, d, fp) in enumerate(rows, 1)],
                                 FINDINGS_SCHEMA)


def test_details_parsing_and_backfill(spark):
    obj = {"issue_type": "RISKY_ITC", "vendor": "Acme", "invoice_number": "INV-1", "amount": 1180.0,
           "details": "In purchase register, not GSTR-2B."}
    rows = [
        ("RISKY_ITC", json.dumps(obj), "old"),
        ("RISKY_ITC", json.dumps(json.dumps(obj)), None),
        ("UNCLAIMED_ITC", '{"issue_type": "UNCLAIMED_ITC", "vendor": NaN, "invoice_number": "INV-9", "amount": 300.0}',
         "Demo-UNCLAIMED_ITC-nan-INV-9-300.0"),
        ("RISKY_ITC", '{"issue_type": "RISKY_ITC", "vendor": "Acme", "amou', "kept"),
        ("EXCESS_ITC_CLAIMED", '{"issue_type": "EXCESS_ITC_CLAIMED", "vendor": "N/A", "invoice_number": "N/A", '
                               '"amount": 461, "count": "2"}', None),
        ("RISKY_ITC", '[1, 2]', None),
    ]
    stored = _stored(spark, rows)
    audits = spark.createDataFrame([(1, 7, "Demo", dt.datetime(2024, 1, 5), None)],
                                   "id bigint, user_id bigint, company_name string, timestamp timestamp, "
                                   "report_url string")
    p = {r.id: r for r in hist.findings_details_parsed(stored).collect()}
    assert p[1].parse_ok and p[1].amount == 1180.0 and p[1].vendor == "Acme"
    assert p[2].parse_ok and p[2].invoice_number == "INV-1"
    assert p[3].parse_ok and p[3].vendor is None and p[3].amount == 300.0
    assert not p[4].parse_ok and p[4].error and p[4].vendor is None
    assert p[5].parse_ok and p[5]["count"] is None and p[5].amount == 461.0
    assert not p[6].parse_ok
    b = {r.id: r for r in hist.fingerprint_backfill(stored, audits).collect()}
    assert b[1].fingerprint == "Demo-RISKY_ITC-Acme-INV-1-1180.0" and b[1].changed
    assert b[2].fingerprint == "Demo-RISKY_ITC-Acme-INV-1-1180.0" and b[2].changed
    assert b[3].fingerprint == "Demo-UNCLAIMED_ITC-nan-INV-9-300.0" and not b[3].changed
    assert b[4].fingerprint == "kept" and not b[4].changed
    assert b[5].fingerprint == "Demo-EXCESS_ITC_CLAIMED-N/A-N/A-461"
    assert b[6].fingerprint is None and not b[6].changed


def test_dashboard_views(spark):
    audits = spark.createDataFrame(
        [(1, 7, "Demo", dt.datetime(2024, 1, 5), "u1"), (2, 7, "Demo", dt.datetime(2024, 2, 5), None),
         (3, 7, "Other", None, None), (4, 8, "Demo", dt.datetime(2024, 2, 5), None)],
        "id bigint, user_id bigint, company_name string, timestamp timestamp, report_url string")
    h = {r.audit_id: r.position for r in hist.user_audit_history(audits, 7).collect()}
    assert h == {2: 1, 1: 2, 3: 3}
    latest = {r.user_id: (r.latest_audit_id, r.audit_count) for r in hist.latest_audit_per_user(audits).collect()}
    assert latest == {7: (2, 3), 8: (4, 1)}
    users = spark.createDataFrame(
        [(7, "a@x.example", dt.datetime(2024, 4, 1)), (8, "b@x.example", dt.datetime(2024, 3, 1)),
         (9, "c@x.example", dt.datetime(2024, 3, 10)), (10, "d@x.example", None)],
        "id bigint, email string, access_valid_until timestamp")
    as_of = dt.datetime(2024, 3, 6, 0, 0, 0)
    active = {r.id for r in hist.subscription_status(users, as_of).filter("active").collect()}
    assert active == {7, 9}
    # User 7's latest audit is exactly 30 days old: not reminded; 9 never audited.
    rem = {r.user_id for r in hist.reminder_recipients(users, audits, dt.datetime(2024, 3, 6, 0, 0, 0)).collect()}
    assert rem == {9}
    rem2 = {r.user_id for r in hist.reminder_recipients(users, audits, dt.datetime(2024, 3, 6, 0, 0, 1)).collect()}
    assert rem2 == {7, 9}
    m = hist.platform_metrics(users, audits, _stored(spark, [("X", "{}", None)]), as_of).first()
    assert tuple(m) == (4, 4, 1, 2)


def test_recurring_findings(spark):
    audits = spark.createDataFrame(
        [(1, 7, "Demo", dt.datetime(2024, 1, 5)), (2, 7, "Demo", dt.datetime(2024, 2, 5)),
         (3, 7, "Demo", dt.datetime(2024, 3, 5))], "id bigint, user_id bigint, company_name string, timestamp timestamp")
    ts = dt.datetime(2024, 1, 5)
    f = spark.createDataFrame(
        [(1, 1, "T", "{}", "A", False, ts), (2, 2, "T", "{}", "A", True, ts), (3, 2, "T", "{}", "A", True, ts),
         (4, 3, "T", "{}", "B", False, ts), (5, 1, "T", "{}", "B", False, ts), (6, 3, "T", "{}", None, False, ts)],
        FINDINGS_SCHEMA)
    r = {x.fingerprint: (x.audits_seen, x.occurrences, x.in_latest) for x in hist.recurring_findings(audits, f).collect()}
    assert r == {"A": (2, 3, False), "B": (2, 2, True)}
    mr = hist.monthly_repeat_rate(audits, f).orderBy("month").collect()
    assert [(x.month, x.findings, x.repeats) for x in mr] == [("2024-01", 2, 0), ("2024-02", 2, 2), ("2024-03", 2, 0)]
    ic = {(x.audit_id, x.issue_type): (x.findings, x.repeats) for x in hist.audit_issue_counts(audits, f).collect()}
    assert ic[(2, "T")] == (2, 2)


def test_nan_values_in_lists_and_objects(spark):
    # Made-up stored details with bare NaN tokens in several positions.
    rows = [("RISKY_ITC", '{"vendor": NaN, "amount": NaN, "tags": [NaN,NaN], "invoice_number": "A"}', None)]
    p = hist.findings_details_parsed(_stored(spark, rows)).first()
    assert p.parse_ok and p.vendor is None and p.amount is None and p.invoice_number == "A"
