"""The same results as the jobs, written as plain SQL for DuckDB.

Each constant is one query over the tables registered as views under their
own names. They are written the naive way (full pair joins, correlated
counts) so the tests that compare them with the Spark jobs check the jobs'
rewrites independently.
"""

from ledgerlens.config import REGISTER_TABLES

# Accounting amount of a text cell: currency marks and separators dropped,
# '(' as '-', ')' dropped, edge white space trimmed; a number or 0.
_CLEAN = ("regexp_replace(replace(replace(replace(replace(replace(replace(replace({x}, ',', ''), '₹', ''), "
          "'Rs.', ''), 'Rs', ''), 'INR', ''), '(', '-'), ')', ''), '^\\s+|\\s+$', '', 'g')")
_NUMBER = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _money(x: str) -> str:
    c = _CLEAN.format(x=x)
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN regexp_full_match({c}, {_NUMBER}) "
            f"THEN coalesce(TRY_CAST({c} AS DECIMAL(20,4)), 0::DECIMAL(20,4)) ELSE 0::DECIMAL(20,4) END)")


def _date(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    layouts = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        ("[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}", "%d.%m.%Y"),
        ("[0-9]{2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    ]
    parts = ", ".join(f"CASE WHEN regexp_full_match({t}, '{s}') THEN try_strptime({t}, '{f}')::DATE END"
                      for s, f in layouts)
    return f"coalesce({parts})"


def _key(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def _pres(table: str, cols: list[str]) -> str:
    items = ", ".join(f"bool_or({c} IS NOT NULL) AS has_{c}" for c in cols)
    return f"(SELECT audit_id, {items} FROM {table} GROUP BY audit_id)"


TYPED_PURCHASE_REGISTER = f"""
SELECT row_id, audit_id, {_date('invoice_date')} AS invoice_date, invoice_date AS invoice_date_text,
       invoice_number, vendor_name, vendor_gstin, {_money('taxable_value')} AS taxable_value,
       {_money('total_invoice_value')} AS total_invoice_value, has_po
FROM purchase_register
"""

TYPED_TDS_REGISTER = f"""
SELECT row_id, audit_id, {_date('payment_date')} AS payment_date, payment_date AS payment_date_text, vendor_name,
       {_money('amount_paid')} AS amount_paid, {_key('tds_section')} AS section, tds_section AS tds_section_text,
       {_money('tds_deducted')} AS tds_deducted
FROM tds_register
"""

TYPED_GSTR2B_REGISTER = f"""
SELECT row_id, audit_id, {_date('invoice_date')} AS invoice_date, invoice_date AS invoice_date_text, invoice_number,
       vendor_gstin, {_money('total_invoice_value')} AS total_invoice_value,
       total_invoice_value AS total_invoice_value_text, vendor_name
FROM gstr2b_register
"""

TYPED_GSTR3B_REGISTER = f"""
SELECT row_id, audit_id, return_period, {_money('itc_available')} AS itc_available,
       {_money('itc_claimed')} AS itc_claimed, {_money('tax_paid_cash')} AS tax_paid_cash
FROM gstr3b_register
"""

INVOICES_WITHOUT_PO = f"""
SELECT audit_id, row_id AS source_row_id, 'INVOICE_WITHOUT_PO' AS issue_type, vendor_name AS vendor,
       invoice_number, {_money('total_invoice_value')} AS amount, 'No Purchase Order linked.' AS details
FROM purchase_register WHERE upper(has_po) IN ('NO', 'N', '')
"""

DUPLICATE_INVOICES = f"""
WITH ok AS (SELECT audit_id FROM {_pres('purchase_register', ['vendor_name', 'invoice_number', 'invoice_date', 'total_invoice_value'])}
            WHERE has_vendor_name AND has_invoice_number AND has_invoice_date AND has_total_invoice_value),
g AS (
  SELECT p.audit_id, vendor_name, invoice_number, invoice_date, count(*) AS n, min(row_id) AS first_row
  FROM purchase_register p JOIN ok USING (audit_id)
  WHERE vendor_name IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 2)
SELECT g.audit_id, g.first_row AS source_row_id, 'DUPLICATE_INVOICE' AS issue_type, g.vendor_name AS vendor,
       g.invoice_number, {_money('p.total_invoice_value')} AS amount, 'Found ' || g.n || ' instances.' AS details,
       g.n::BIGINT AS count, g.invoice_date AS invoice_date_text
FROM g JOIN purchase_register p ON p.row_id = g.first_row AND p.audit_id = g.audit_id
"""

_RATES = "(VALUES ('194C', 0.02::DECIMAL(6,4)), ('194J', 0.10::DECIMAL(6,4)), ('194I', 0.10::DECIMAL(6,4))) r(section, rate)"

TDS_INCORRECT_DEDUCTIONS = f"""
WITH ok AS (SELECT audit_id FROM {_pres('tds_register', ['vendor_name', 'tds_section', 'tds_deducted', 'amount_paid'])}
            WHERE has_vendor_name AND has_tds_section AND has_tds_deducted AND has_amount_paid),
t AS (SELECT audit_id, row_id, vendor_name, {_key('tds_section')} AS section, {_money('amount_paid')} AS paid,
             {_money('tds_deducted')} AS deducted FROM tds_register JOIN ok USING (audit_id)),
e AS (SELECT t.*, paid * rate AS expected FROM t JOIN {_RATES} USING (section))
SELECT audit_id, row_id AS source_row_id, 'TDS_INCORRECT_DEDUCTION' AS issue_type, vendor_name AS vendor, section,
       paid AS amount_paid, deducted AS tds_deducted, round_even(expected, 2)::DECIMAL(20,2) AS expected_tds,
       round_even(expected - deducted, 2)::DECIMAL(20,2) AS shortfall,
       'Shortfall of ' || round_even(expected - deducted, 2)::DECIMAL(20,2)::VARCHAR AS details
FROM e WHERE abs(deducted - expected) > 1
"""

TDS_UNKNOWN_SECTIONS = f"""
WITH ok AS (SELECT audit_id FROM {_pres('tds_register', ['vendor_name', 'tds_section', 'tds_deducted', 'amount_paid'])}
            WHERE has_vendor_name AND has_tds_section AND has_tds_deducted AND NOT has_amount_paid)
SELECT audit_id, row_id AS source_row_id, 'TDS_UNKNOWN_SECTION' AS issue_type, vendor_name AS vendor,
       {_key('tds_section')} AS section, {_money('tds_deducted')} AS tds_deducted,
       'TDS deducted under an unrecognized or non-standard section ''' || coalesce({_key('tds_section')}, '') || '''.' AS details
FROM tds_register JOIN ok USING (audit_id)
WHERE {_key('tds_section')} IS NULL OR {_key('tds_section')} NOT IN ('194C', '194J', '194I')
"""

_ENRICHED = f"""
  SELECT g.row_id, g.audit_id, g.invoice_number, g.vendor_gstin, g.total_invoice_value,
         CASE WHEN gp.has_vendor_name THEN g.vendor_name ELSE (
           SELECT p.vendor_name FROM purchase_register p
           JOIN {_pres('purchase_register', ['vendor_gstin', 'vendor_name'])} pp ON pp.audit_id = p.audit_id
           WHERE pp.has_vendor_gstin AND pp.has_vendor_name
             AND p.audit_id = g.audit_id AND p.vendor_gstin = g.vendor_gstin
           ORDER BY p.row_id LIMIT 1) END AS vendor_name,
         NOT gp.has_vendor_name AS filled
  FROM gstr2b_register g JOIN {_pres('gstr2b_register', ['vendor_name'])} gp USING (audit_id)
"""

GSTR2B_VENDOR_ENRICHMENT = _ENRICHED

_ITC = f"""
WITH pok AS (SELECT audit_id FROM {_pres('purchase_register', ['invoice_number', 'vendor_gstin', 'total_invoice_value', 'vendor_name'])}
             WHERE has_invoice_number AND has_vendor_gstin AND has_total_invoice_value AND has_vendor_name),
gok AS (SELECT audit_id FROM {_pres('gstr2b_register', ['invoice_number', 'vendor_gstin', 'total_invoice_value'])}
        WHERE has_invoice_number AND has_vendor_gstin AND has_total_invoice_value),
ok AS (SELECT audit_id FROM pok JOIN gok USING (audit_id)),
p AS (SELECT p.*, {_key('invoice_number')} AS kn, {_key('vendor_gstin')} AS kg FROM purchase_register p JOIN ok USING (audit_id)),
g AS (SELECT e.*, {_key('invoice_number')} AS kn, {_key('vendor_gstin')} AS kg FROM ({_ENRICHED}) e JOIN ok USING (audit_id)),
m AS (SELECT p.audit_id AS pa, p.row_id AS prow, p.vendor_name AS pv, p.invoice_number AS pn,
             p.total_invoice_value AS pt, g.audit_id AS ga, g.row_id AS grow, g.vendor_name AS gv,
             g.invoice_number AS gn, g.total_invoice_value AS gt
      FROM p FULL OUTER JOIN g ON p.audit_id = g.audit_id AND p.kn IS NOT DISTINCT FROM g.kn
                               AND p.kg IS NOT DISTINCT FROM g.kg)
"""

RISKY_ITC = _ITC + f"""
SELECT DISTINCT pa AS audit_id, prow AS source_row_id, 'RISKY_ITC' AS issue_type, pv AS vendor, pn AS invoice_number,
       {_money('pt')} AS amount, 'In purchase register, not GSTR-2B.' AS details
FROM m WHERE ga IS NULL
"""

UNCLAIMED_ITC = _ITC + f"""
SELECT DISTINCT ga AS audit_id, grow AS source_row_id, 'UNCLAIMED_ITC' AS issue_type, gv AS vendor, gn AS invoice_number,
       {_money('gt')} AS amount, 'In GSTR-2B, not purchase register.' AS details
FROM m WHERE pa IS NULL
"""

EXCESS_ITC_CLAIMED = f"""
WITH a AS (SELECT audit_id, sum({_money('total_invoice_value')}) AS available FROM gstr2b_register
           GROUP BY audit_id HAVING bool_or(total_invoice_value IS NOT NULL)),
c AS (SELECT audit_id, sum({_money('itc_claimed')}) AS claimed FROM gstr3b_register
      GROUP BY audit_id HAVING bool_or(itc_claimed IS NOT NULL))
SELECT audit_id, 'EXCESS_ITC_CLAIMED' AS issue_type, 'N/A' AS vendor, 'N/A' AS invoice_number,
       round_even(claimed, 2)::DECIMAL(20,2) AS itc_claimed, round_even(available, 2)::DECIMAL(20,2) AS itc_available,
       round_even(claimed - available, 2)::DECIMAL(20,2) AS amount,
       'ITC claimed in GSTR-3B (₹' || format('{{:,.2f}}', round_even(claimed, 2)::DECIMAL(20,2)) ||
       ') exceeds ITC available in GSTR-2B (₹' || format('{{:,.2f}}', round_even(available, 2)::DECIMAL(20,2)) || ').' AS details
FROM a JOIN c USING (audit_id) WHERE claimed > available
"""

_WIDE = ("audit_id, source_row_id, issue_type, vendor, {inv} AS invoice_number, amount::DECIMAL(20,4) AS amount, "
         "{count} AS count, {section} AS section, {paid} AS amount_paid, {exp} AS expected_tds, {ded} AS tds_deducted, "
         "details")


def _wide(sql: str, count="NULL::BIGINT", section="NULL::VARCHAR", paid="NULL::DECIMAL(20,4)",
          exp="NULL::DECIMAL(20,4)", ded="NULL::DECIMAL(20,4)", amount=True, src=True, inv="invoice_number") -> str:
    cols = _WIDE.format(count=count, section=section, paid=paid, exp=exp, ded=ded, inv=inv)
    if not amount:
        cols = cols.replace("amount::DECIMAL(20,4) AS amount", "NULL::DECIMAL(20,4) AS amount")
    if not src:
        cols = cols.replace("source_row_id,", "NULL::BIGINT AS source_row_id,")
    return f"SELECT {cols} FROM ({sql})"


VENDOR_FINDINGS = (_wide(DUPLICATE_INVOICES, count="count") + " UNION ALL " + _wide(INVOICES_WITHOUT_PO))

ALL_FINDINGS = " UNION ALL ".join([
    _wide(DUPLICATE_INVOICES, count="count"),
    _wide(INVOICES_WITHOUT_PO),
    _wide(TDS_INCORRECT_DEDUCTIONS, section="section", paid="amount_paid",
          exp="expected_tds::DECIMAL(20,4)", ded="tds_deducted", amount=False, inv="NULL::VARCHAR"),
    _wide(TDS_UNKNOWN_SECTIONS, section="section", ded="tds_deducted", amount=False, inv="NULL::VARCHAR"),
    _wide(RISKY_ITC),
    _wide(UNCLAIMED_ITC),
    _wide(EXCESS_ITC_CLAIMED, src=False),
])

_REG_RUNS = "(SELECT audit_id FROM audit_runs WHERE source = 'registers')"

INVOICE_QUALITY_SCORE = f"""
WITH c AS (SELECT audit_id, count(*) AS total, count(*) FILTER (WHERE upper(has_po) IN ('YES', 'Y')) AS linked
           FROM purchase_register GROUP BY audit_id),
s AS (SELECT r.audit_id, coalesce(total, 0) AS total, coalesce(linked, 0) AS linked,
             CASE WHEN coalesce(total, 0) > 0 THEN round_even(linked::DECIMAL(38,10) * 100 / total, 0)::INT ELSE 0 END AS score
      FROM {_REG_RUNS} r LEFT JOIN c USING (audit_id))
SELECT audit_id, total::BIGINT AS total_invoices, linked::BIGINT AS po_linked, score,
       CASE WHEN total = 0 THEN 'N/A' WHEN score >= 95 THEN 'A+' WHEN score >= 85 THEN 'A' WHEN score >= 70 THEN 'B'
            WHEN score >= 50 THEN 'C' ELSE 'F' END AS grade
FROM s
"""

MONTHLY_SPEND_TREND = f"""
WITH ok AS (SELECT audit_id FROM {_pres('purchase_register', ['invoice_date', 'total_invoice_value'])}
            WHERE has_invoice_date AND has_total_invoice_value),
r AS (SELECT audit_id, {_date('invoice_date')} AS d, {_money('total_invoice_value')} AS amt
      FROM purchase_register JOIN ok USING (audit_id))
SELECT audit_id, strftime(d, '%Y-%m') AS month, sum(coalesce(amt, 0))::DECIMAL(30,4) AS spend
FROM r WHERE d IS NOT NULL GROUP BY ALL
"""

_SPEND = f"""
WITH ok AS (SELECT audit_id FROM {_pres('purchase_register', ['vendor_name', 'total_invoice_value'])}
            WHERE has_vendor_name AND has_total_invoice_value),
rows AS (SELECT audit_id, vendor_name, coalesce({_money('total_invoice_value')}, 0) AS amt
         FROM purchase_register JOIN ok USING (audit_id)),
tot AS (SELECT audit_id, sum(amt) AS total FROM rows GROUP BY audit_id HAVING sum(amt) <> 0),
v AS (SELECT audit_id, vendor_name, sum(amt) AS spend FROM rows WHERE vendor_name IS NOT NULL GROUP BY ALL),
rk AS (SELECT v.*, row_number() OVER (PARTITION BY audit_id ORDER BY spend DESC, vendor_name ASC) AS rank
       FROM v JOIN tot USING (audit_id))
"""

TOP_VENDORS = _SPEND + """
SELECT audit_id, rank::INT AS rank, vendor_name AS vendor, round_even(spend, 2)::DECIMAL(20,2) AS spend,
       round_even(spend / total * 100, 2)::DECIMAL(20,2) AS share_pct
FROM rk JOIN tot USING (audit_id) WHERE rank <= 10
"""

VENDOR_SPEND_EXPOSURE = _SPEND + f""",
top AS (SELECT audit_id, sum(spend) AS top_spend, count(*) AS n FROM rk WHERE rank <= 10 GROUP BY audit_id)
SELECT r.audit_id, coalesce(round_even(total, 2), 0)::DECIMAL(20,2) AS total_spend,
       coalesce(round_even(top_spend, 2), 0)::DECIMAL(20,2) AS top_spend, coalesce(n, 0)::INT AS top_vendor_count,
       coalesce(round_even(top_spend / total * 100, 2), 0)::DECIMAL(20,2) AS concentration_pct
FROM {_REG_RUNS} r LEFT JOIN tot USING (audit_id) LEFT JOIN top USING (audit_id)
"""

_PAIRS = f"""
inv AS (SELECT audit_id, row_id, vendor_name, {_date('invoice_date')} AS d FROM purchase_register),
pay AS (SELECT audit_id, row_id, vendor_name, {_date('payment_date')} AS d FROM tds_register),
pairs AS (SELECT pay.audit_id, pay.row_id AS tds_row_id, inv.row_id AS purchase_row_id, pay.vendor_name,
                 pay.d AS payment_date, inv.d AS invoice_date, (pay.d - inv.d)::INT AS lag_days,
                 isodow(pay.d) >= 6 AS weekend
          FROM pay JOIN inv ON pay.audit_id = inv.audit_id AND pay.vendor_name = inv.vendor_name
          WHERE pay.d IS NOT NULL AND inv.d IS NOT NULL)
"""

PAYMENT_INVOICE_PAIRS = "WITH " + _PAIRS + " SELECT * FROM pairs"

_BULK = f"""
bulk AS (SELECT audit_id, count(*) AS dated, count(*) FILTER (WHERE n >= 10) AS days, sum(n) AS dated_payments
         FROM (SELECT audit_id, d, count(*) AS n FROM pay WHERE d IS NOT NULL GROUP BY ALL) GROUP BY audit_id),
has_pairs AS (SELECT DISTINCT audit_id FROM pairs)
"""

BULK_PAYMENT_DAYS = "WITH " + _PAIRS + "," + _BULK + f"""
SELECT r.audit_id, coalesce(dated_payments, 0)::BIGINT AS dated_payments,
       (CASE WHEN h.audit_id IS NULL THEN 0 ELSE coalesce(days, 0) END)::BIGINT AS bulk_payment_days
FROM {_REG_RUNS} r LEFT JOIN bulk USING (audit_id) LEFT JOIN has_pairs h ON h.audit_id = r.audit_id
"""

PAYMENT_PATTERNS = "WITH " + _PAIRS + "," + _BULK + f""",
s AS (SELECT audit_id, count(*) AS pairs, count(*) FILTER (WHERE lag_days >= 0) AS valid_pairs,
             sum(lag_days) FILTER (WHERE lag_days >= 0) AS total_lag,
             count(*) FILTER (WHERE lag_days > 30) AS late, count(*) FILTER (WHERE weekend) AS wkd
      FROM pairs GROUP BY audit_id)
SELECT r.audit_id, coalesce(pairs, 0)::BIGINT AS pairs, coalesce(valid_pairs, 0)::BIGINT AS valid_pairs,
       coalesce(total_lag, 0)::BIGINT AS total_lag_days,
       CASE WHEN valid_pairs > 0 THEN trunc(total_lag / valid_pairs)::INT END AS avg_payment_days,
       coalesce(late, 0)::BIGINT AS late_payments, coalesce(wkd, 0)::BIGINT AS weekend_payments,
       (CASE WHEN coalesce(pairs, 0) = 0 THEN 0 ELSE coalesce(days, 0) END)::BIGINT AS bulk_payment_days
FROM {_REG_RUNS} r LEFT JOIN s USING (audit_id) LEFT JOIN bulk USING (audit_id)
"""

PAYMENT_LAG_QUANTILES = "WITH " + _PAIRS + f""",
v AS (SELECT audit_id, lag_days, row_number() OVER (PARTITION BY audit_id ORDER BY lag_days) AS rn,
             count(*) OVER (PARTITION BY audit_id) AS n FROM pairs WHERE lag_days >= 0),
q AS (SELECT audit_id, max(n) AS n, max(lag_days) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
             max(lag_days) FILTER (WHERE rn = ceil(0.9 * n)) AS p90 FROM v GROUP BY audit_id)
SELECT r.audit_id, coalesce(n, 0)::BIGINT AS valid_pairs, p50::INT AS p50_lag_days, p90::INT AS p90_lag_days
FROM {_REG_RUNS} r LEFT JOIN q USING (audit_id)
"""

_FINDINGS_OF_RUNS = f"(SELECT * FROM ({ALL_FINDINGS}) WHERE audit_id IN {_REG_RUNS})"

_TOTALS = f"""
t AS (SELECT audit_id,
        sum(amount) FILTER (WHERE issue_type = 'DUPLICATE_INVOICE') AS dup,
        sum(coalesce(amount, 0)) FILTER (WHERE issue_type = 'INVOICE_WITHOUT_PO') AS nopo,
        sum(amount) FILTER (WHERE issue_type = 'RISKY_ITC') AS risky,
        sum(amount) FILTER (WHERE issue_type = 'UNCLAIMED_ITC') AS unclaimed,
        sum(round_even(expected_tds, 2) - tds_deducted) FILTER (WHERE issue_type = 'TDS_INCORRECT_DEDUCTION') AS tds,
        count(*) FILTER (WHERE issue_type = 'TDS_INCORRECT_DEDUCTION') AS incorrect
      FROM {_FINDINGS_OF_RUNS} GROUP BY audit_id)
"""

VENDOR_RISK_TOTALS = "WITH " + _TOTALS + f"""
SELECT r.audit_id, round_even(coalesce(dup, 0), 2)::DECIMAL(20,2) AS duplicate_payment_risk,
       round_even(coalesce(nopo, 0), 2)::DECIMAL(20,2) AS unauthorized_spend_risk,
       round_even(coalesce(dup, 0) + coalesce(nopo, 0), 2)::DECIMAL(20,2) AS total_risk
FROM {_REG_RUNS} r LEFT JOIN t USING (audit_id)
"""

TDS_LIABILITY_TOTALS = "WITH " + _TOTALS + f"""
SELECT r.audit_id, coalesce(incorrect, 0)::BIGINT AS incorrect_count,
       round_even(coalesce(tds, 0), 2)::DECIMAL(20,2) AS total_liability_risk
FROM {_REG_RUNS} r LEFT JOIN t USING (audit_id)
"""

GST_ITC_TOTALS = "WITH " + _TOTALS + f"""
SELECT r.audit_id, round_even(coalesce(unclaimed, 0), 2)::DECIMAL(20,2) AS unclaimed_itc_opportunity,
       round_even(coalesce(risky, 0), 2)::DECIMAL(20,2) AS risky_itc_exposure
FROM {_REG_RUNS} r LEFT JOIN t USING (audit_id)
"""

RISK_EXPOSURE = "WITH " + _TOTALS + f"""
SELECT r.audit_id, round_even(coalesce(dup, 0), 2)::DECIMAL(20,2) AS critical,
       round_even(coalesce(nopo, 0), 2)::DECIMAL(20,2) AS high, round_even(coalesce(risky, 0), 2)::DECIMAL(20,2) AS medium,
       round_even(coalesce(unclaimed, 0), 2)::DECIMAL(20,2) AS opportunity,
       round_even(coalesce(tds, 0), 2)::DECIMAL(20,2) AS tds_liability,
       (round_even(coalesce(dup, 0), 2) + round_even(coalesce(nopo, 0), 2) + round_even(coalesce(risky, 0), 2)
        + round_even(coalesce(tds, 0), 2))::DECIMAL(20,2) AS total_exposure
FROM {_REG_RUNS} r LEFT JOIN t USING (audit_id)
"""

PLATFORM_VENDOR_REACH = f"""
WITH r AS (SELECT audit_id, vendor_name, {_key('vendor_gstin')} AS gstin, {_money('total_invoice_value')} AS amt
           FROM purchase_register)
SELECT gstin, count(DISTINCT audit_id) AS audits, count(*) AS invoices,
       round_even(sum(coalesce(amt, 0)), 2)::DECIMAL(20,2) AS spend, count(DISTINCT vendor_name) AS name_spellings
FROM r WHERE gstin IS NOT NULL AND gstin <> '' GROUP BY gstin
"""

FINGERPRINT_HISTORY_COUNTS = """
SELECT a.user_id, a.company_name, f.fingerprint, count(*) AS occurrences, count(DISTINCT f.audit_id) AS audits_seen,
       max(a.timestamp) AS last_seen
FROM audit_findings f JOIN audits a ON a.id = f.audit_id
WHERE f.fingerprint IS NOT NULL GROUP BY ALL
"""

RECURRING_FINDINGS = """
WITH s AS (SELECT a.user_id, a.company_name, f.fingerprint, f.audit_id, a.timestamp
           FROM audit_findings f JOIN audits a ON a.id = f.audit_id WHERE f.fingerprint IS NOT NULL),
latest AS (SELECT user_id, company_name,
                  arg_max(id, (timestamp IS NOT NULL, timestamp, id)) AS latest_id FROM audits GROUP BY ALL)
SELECT s.user_id, s.company_name, s.fingerprint, count(DISTINCT s.audit_id) AS audits_seen, count(*) AS occurrences,
       min(s.timestamp) AS first_seen, max(s.timestamp) AS last_seen, bool_or(s.audit_id = l.latest_id) AS in_latest
FROM s JOIN latest l USING (user_id, company_name)
GROUP BY ALL HAVING count(DISTINCT s.audit_id) >= 2
"""

MONTHLY_REPEAT_RATE = """
SELECT strftime(a.timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS findings,
       count(*) FILTER (WHERE f.is_repeat) AS repeats,
       (count(*) FILTER (WHERE f.is_repeat))::DOUBLE / count(*) AS repeat_share, count(DISTINCT f.audit_id) AS audits
FROM audit_findings f JOIN audits a ON a.id = f.audit_id WHERE a.timestamp IS NOT NULL GROUP BY 1
"""

USER_AUDIT_HISTORY = """
SELECT user_id, id AS audit_id, company_name, timestamp, report_url,
       row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC NULLS LAST, id DESC)::INT AS position
FROM audits
"""

LATEST_AUDIT_PER_USER = """
SELECT user_id, max(timestamp) AS latest_timestamp,
       arg_max(id, (timestamp IS NOT NULL, timestamp, id)) AS latest_audit_id, count(*) AS audit_count
FROM audits GROUP BY user_id
"""

MANIFEST_VALIDATION = """
WITH f AS (SELECT audit_id, count(*) FILTER (WHERE file_name IS NOT NULL AND file_name <> '') AS accepted_files,
                  count(*) FILTER (WHERE file_name IS NULL OR file_name = '') AS skipped_unnamed,
                  count(*) FILTER (WHERE file_name IS NOT NULL AND file_name <> '' AND (n_bytes = 0 OR len(headers) = 0)) AS empty_files,
                  list_sort(list_distinct(list(doc_type) FILTER (WHERE file_name IS NOT NULL AND file_name <> ''))) AS present_types
           FROM upload_files GROUP BY audit_id),
r AS (SELECT r.audit_id, coalesce(accepted_files, 0) AS accepted_files, coalesce(skipped_unnamed, 0) AS skipped_unnamed,
             coalesce(empty_files, 0) AS empty_files, coalesce(present_types, []::VARCHAR[]) AS present_types
      FROM audit_runs r LEFT JOIN f USING (audit_id) WHERE r.source = 'uploads')
SELECT audit_id, accepted_files::BIGINT AS accepted_files, skipped_unnamed::BIGINT AS skipped_unnamed,
       empty_files::BIGINT AS empty_files, present_types,
       list_sort(list_filter(['gstr2b', 'purchase', 'tds'], lambda x: NOT list_contains(present_types, x))) AS missing_required,
       len(list_filter(['gstr2b', 'purchase', 'tds'], lambda x: NOT list_contains(present_types, x))) = 0 AS valid
FROM r
"""

FILE_SAMPLE_ROWS = """
SELECT file_id, line_no, rank::INT AS rank, cells FROM (
  SELECT file_id, line_no, cells, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS rank FROM upload_rows)
WHERE rank <= 3
"""

AMOUNT_PARSE_VARIANTS = f"""
SELECT row_id, audit_id, total_invoice_value AS text,
  (CASE WHEN regexp_full_match(regexp_replace(total_invoice_value, '^\\s+|\\s+$', '', 'g'), {_NUMBER})
        THEN coalesce(TRY_CAST(regexp_replace(total_invoice_value, '^\\s+|\\s+$', '', 'g') AS DECIMAL(20,4)), 0)
        ELSE 0 END)::DECIMAL(20,4) AS plain,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(total_invoice_value, ',', ''), '-?[0-9]+\\.?[0-9]*', 0), '') AS DECIMAL(20,4)), 0)::DECIMAL(20,4) AS token,
  {_money('total_invoice_value')} AS accounting
FROM purchase_register WHERE total_invoice_value IS NOT NULL
"""

UPLOAD_CELLS = """
WITH f AS (SELECT file_id, audit_id, doc_type, headers FROM upload_files WHERE file_name IS NOT NULL AND file_name <> ''),
h AS (SELECT file_id, audit_id, doc_type, unnest(range(len(headers))) AS i, unnest(headers) AS name FROM f),
n AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY file_id, name ORDER BY i) > 1
                     THEN name || '.' || (count(*) OVER (PARTITION BY file_id, name ORDER BY i) - 1) ELSE name END AS column_name
      FROM h)
SELECT n.audit_id, n.file_id, n.doc_type, r.row_id, r.line_no, n.i::INT AS column_index, n.column_name,
       coalesce(r.cells[n.i + 1], '') AS value
FROM upload_rows r JOIN n ON r.file_id = n.file_id
"""


def _amount_text(x: str) -> str:
    t = f"regexp_replace({x}::DECIMAL(38,10)::VARCHAR, '0+$', '')"
    return f"(CASE WHEN {x} IS NOT NULL THEN CASE WHEN {t} LIKE '%.' THEN {t} || '0' ELSE {t} END END)"


TAG_REPEAT_FINDINGS = f"""
WITH r AS (SELECT audit_id, user_id, company_name, requested_at FROM audit_runs WHERE source = 'registers'),
f AS (SELECT * FROM ({ALL_FINDINGS}) WHERE audit_id IN (SELECT audit_id FROM r)),
fp AS (SELECT f.*, r.user_id, r.company_name, r.requested_at,
              concat_ws('-', nullif(r.company_name, ''), nullif(f.issue_type, ''),
                        nullif(CASE WHEN f.issue_type = 'UNCLAIMED_ITC' AND f.vendor IS NULL THEN 'nan' ELSE f.vendor END, ''),
                        nullif(f.invoice_number, ''), nullif({_amount_text('f.amount')}, '')) AS fingerprint
       FROM f JOIN r USING (audit_id)),
hist AS (SELECT a.user_id, a.company_name, af.fingerprint, a.timestamp
         FROM audit_findings af JOIN audits a ON a.id = af.audit_id
         WHERE af.fingerprint IS NOT NULL AND af.audit_id NOT IN (SELECT audit_id FROM r)),
tagged AS (
  SELECT fp.*,
    (SELECT count(*) FROM hist h WHERE h.fingerprint = fp.fingerprint AND h.user_id = fp.user_id
        AND h.company_name = fp.company_name AND h.timestamp < fp.requested_at)
    + (SELECT count(*) FROM fp o WHERE o.fingerprint = fp.fingerprint AND o.user_id = fp.user_id
        AND o.company_name = fp.company_name AND o.audit_id <> fp.audit_id
        AND (o.requested_at < fp.requested_at OR (o.requested_at = fp.requested_at AND o.audit_id < fp.audit_id)))
    AS past
  FROM fp)
SELECT audit_id, source_row_id, issue_type, vendor, invoice_number, amount, count, section, amount_paid,
       expected_tds, tds_deducted, details, fingerprint, past::BIGINT AS past_occurrences, past > 0 AS is_repeat
FROM tagged
"""

REGISTER_FIELD_PRESENCE = " UNION ALL ".join(
    f"""SELECT audit_id, '{doc}' AS doc_type,
        list_sort(list_filter([{', '.join(f"CASE WHEN bool_or({c} IS NOT NULL) THEN '{c}' END" for c in cols)}],
                              lambda x: x IS NOT NULL)) AS fields, count(*) AS n_rows
        FROM {table} GROUP BY audit_id"""
    for doc, table, cols in [
        ("purchase", "purchase_register", ["invoice_date", "invoice_number", "vendor_name", "vendor_gstin",
                                           "taxable_value", "total_invoice_value", "has_po"]),
        ("gstr2b", "gstr2b_register", ["invoice_date", "invoice_number", "vendor_gstin", "total_invoice_value",
                                       "vendor_name"]),
        ("tds", "tds_register", ["payment_date", "vendor_name", "amount_paid", "tds_section", "tds_deducted"]),
        ("gstr3b", "gstr3b_register", ["return_period", "itc_available", "itc_claimed", "tax_paid_cash"]),
    ])

VENDOR_PAYMENT_PROFILE = "WITH " + _PAIRS + f""",
pp AS {_pres('purchase_register', ['total_invoice_value'])},
tp AS {_pres('tds_register', ['amount_paid'])},
v AS (SELECT p.audit_id, p.vendor_name, count(*) AS invoices, sum({_money('p.total_invoice_value')}) AS spend
      FROM purchase_register p WHERE vendor_name IS NOT NULL GROUP BY ALL),
t AS (SELECT audit_id, vendor_name, count(*) AS payments, sum({_money('amount_paid')}) AS paid
      FROM tds_register WHERE vendor_name IS NOT NULL GROUP BY ALL),
s AS (SELECT audit_id, vendor_name, count(*) AS pairs, count(*) FILTER (WHERE lag_days >= 0) AS valid_pairs,
             sum(lag_days) FILTER (WHERE lag_days >= 0) AS total_lag, count(*) FILTER (WHERE lag_days > 30) AS late
      FROM pairs GROUP BY ALL)
SELECT v.audit_id, v.vendor_name, v.invoices::BIGINT AS invoices,
       CASE WHEN pp.has_total_invoice_value THEN round_even(coalesce(v.spend, 0), 2)::DECIMAL(20,2) END AS spend,
       coalesce(t.payments, 0)::BIGINT AS payments,
       CASE WHEN tp.has_amount_paid AND coalesce(t.payments, 0) > 0 THEN round_even(coalesce(t.paid, 0), 2)::DECIMAL(20,2) END AS paid,
       coalesce(s.pairs, 0)::BIGINT AS pairs, coalesce(s.valid_pairs, 0)::BIGINT AS valid_pairs,
       CASE WHEN s.valid_pairs > 0 THEN trunc(s.total_lag / s.valid_pairs)::INT END AS avg_payment_days,
       coalesce(s.late, 0)::BIGINT AS late_payments
FROM v JOIN pp USING (audit_id) LEFT JOIN t USING (audit_id, vendor_name) LEFT JOIN tp ON tp.audit_id = v.audit_id
LEFT JOIN s ON s.audit_id = v.audit_id AND s.vendor_name = v.vendor_name
"""

_AS_OF = "(SELECT max(requested_at) FROM audit_runs)"

SUBSCRIPTION_STATUS = f"""
SELECT id, email, access_valid_until, coalesce(access_valid_until > {_AS_OF}, false) AS active FROM users
"""

REMINDER_RECIPIENTS = f"""
WITH last AS (SELECT user_id, max(timestamp) AS last_audit_at FROM audits WHERE timestamp IS NOT NULL GROUP BY user_id)
SELECT u.id AS user_id, u.email, l.last_audit_at
FROM users u LEFT JOIN last l ON l.user_id = u.id
WHERE u.access_valid_until > {_AS_OF}
  AND (l.last_audit_at IS NULL OR l.last_audit_at < {_AS_OF} - INTERVAL 30 DAY)
"""

PLATFORM_METRICS = f"""
SELECT (SELECT count(*) FROM users) AS total_users, (SELECT count(*) FROM audits) AS total_audits_run,
       (SELECT count(*) FROM audit_findings) AS total_findings_identified,
       (SELECT count(*) FROM users WHERE access_valid_until > {_AS_OF}) AS active_subscriptions
"""

MISSING_FIELDS_CATALOGUE = """(VALUES
 ('purchase', 'Invoice_Date'), ('purchase', 'Invoice_Number'), ('purchase', 'Vendor_Name'), ('purchase', 'Vendor_GSTIN'),
 ('purchase', 'Taxable_Value'), ('purchase', 'Total_Invoice_Value'), ('purchase', 'Has_PO'),
 ('tds', 'Payment_Date'), ('tds', 'Vendor_Name'), ('tds', 'Amount_Paid'), ('tds', 'TDS_Section'), ('tds', 'TDS_Deducted'),
 ('gstr2b', 'Invoice_Date'), ('gstr2b', 'Invoice_Number'), ('gstr2b', 'Vendor_GSTIN'), ('gstr2b', 'Total_Invoice_Value'),
 ('gstr2b', 'Vendor_Name'),
 ('gstr3b', 'Return_Period'), ('gstr3b', 'ITC_Available'), ('gstr3b', 'ITC_Claimed'), ('gstr3b', 'Tax_Paid_Cash'),
 ('vendor_master', 'Vendor_Code'), ('vendor_master', 'Vendor_Name'), ('vendor_master', 'Vendor_GSTIN'),
 ('vendor_master', 'Vendor_PAN'), ('vendor_master', 'Vendor_Address'), ('vendor_master', 'Vendor_Bank_Account'),
 ('sales_register', 'Invoice_Date'), ('sales_register', 'Invoice_Number'), ('sales_register', 'Customer_Name'),
 ('sales_register', 'Sales_Invoice_Value')) cat(doc_type, field)"""

ACCEPTED_MAPPINGS = """
WITH p AS (SELECT p.*, f.headers, coalesce(lower(trim(p.confidence)), 'low') AS conf
           FROM mapping_proposals p JOIN upload_files f USING (file_id)),
a AS (SELECT *, CASE WHEN source_column IS NOT NULL THEN 'direct' ELSE 'formula' END AS kind FROM p
      WHERE conf = 'high' AND (
        (source_column IS NOT NULL AND list_contains(headers, source_column))
        OR (source_column IS NULL AND len(coalesce(columns_to_add, [])) > 0 AND coalesce(can_calculate, false)
            AND len(list_filter(columns_to_add, lambda c: list_contains(headers, c))) = len(columns_to_add)))),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, field
                                                  ORDER BY CASE WHEN kind = 'direct' THEN 0 ELSE 1 END, proposal_id) AS rn
                     FROM a) WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, CASE WHEN kind = 'direct'
                                    THEN row_number() OVER (PARTITION BY file_id, source_column ORDER BY proposal_id)
                                    ELSE 1 END AS rc FROM w) WHERE rc = 1)
SELECT file_id, field, proposal_id, kind, source_column,
       CASE WHEN kind = 'formula' THEN list_filter(columns_to_add, lambda c: list_contains(headers, c)) END AS columns_to_add,
       CASE WHEN kind = 'formula' THEN list_filter(coalesce(columns_to_subtract, []), lambda c: list_contains(headers, c)) END
         AS columns_to_subtract
FROM d
"""

MISSING_FIELDS = f"""
WITH acc AS ({ACCEPTED_MAPPINGS})
SELECT f.file_id, f.doc_type, cat.field
FROM upload_files f JOIN {MISSING_FIELDS_CATALOGUE} USING (doc_type)
WHERE f.file_name IS NOT NULL AND f.file_name <> '' AND len(f.headers) > 0
  AND NOT EXISTS (SELECT 1 FROM acc WHERE acc.file_id = f.file_id AND acc.field = cat.field)
"""

# Positions of the dashboard's findings view (its parsed details are checked elsewhere).
AUDIT_FINDING_POSITIONS = """
SELECT f.id, f.audit_id, a.user_id, f.issue_type, f.is_repeat, f.timestamp,
       row_number() OVER (PARTITION BY f.audit_id ORDER BY f.timestamp DESC NULLS LAST, f.id DESC)::INT AS position
FROM audit_findings f JOIN audits a ON a.id = f.audit_id
"""

_TRIMMED = "regexp_replace(value, '^\\s+|\\s+$', '', 'g')"

COLUMN_PROFILES = f"""
WITH c AS ({UPLOAD_CELLS}),
v AS (SELECT file_id, column_index, column_name, value, {_TRIMMED} AS t, upper({_TRIMMED}) AS u FROM c)
SELECT file_id, column_index, column_name, count(*) AS n_values, count(*) FILTER (WHERE t = '') AS n_blank,
  (count(*) FILTER (WHERE t <> '' AND regexp_full_match({_CLEAN.format(x='value')}, {_NUMBER})))::DOUBLE
    / nullif(count(*) FILTER (WHERE t <> ''), 0) AS share_number,
  (count(*) FILTER (WHERE t <> '' AND {_date('value')} IS NOT NULL))::DOUBLE
    / nullif(count(*) FILTER (WHERE t <> ''), 0) AS share_date,
  (count(*) FILTER (WHERE t <> '' AND regexp_full_match(u, '[0-9]{{2}}[A-Z]{{5}}[0-9]{{4}}[A-Z][A-Z0-9]Z[A-Z0-9]')))::DOUBLE
    / nullif(count(*) FILTER (WHERE t <> ''), 0) AS share_gstin,
  (count(*) FILTER (WHERE t <> '' AND regexp_full_match(u, '[A-Z]{{5}}[0-9]{{4}}[A-Z]')))::DOUBLE
    / nullif(count(*) FILTER (WHERE t <> ''), 0) AS share_pan,
  (count(*) FILTER (WHERE t <> '' AND regexp_full_match(regexp_replace(u, '\\s', '', 'g'), '19[0-9][A-Z]{{1,2}}')))::DOUBLE
    / nullif(count(*) FILTER (WHERE t <> ''), 0) AS share_section,
  (count(*) FILTER (WHERE t <> '' AND u IN ('Y', 'N', 'YES', 'NO', 'TRUE', 'FALSE')))::DOUBLE
    / nullif(count(*) FILTER (WHERE t <> ''), 0) AS share_flag
FROM v GROUP BY file_id, column_index, column_name
"""

INGEST_STATUS = f"""
WITH acc AS ({ACCEPTED_MAPPINGS}),
cells AS ({UPLOAD_CELLS}),
mc AS (SELECT DISTINCT file_id, source_column FROM acc
       WHERE kind = 'direct' AND field IN ('Taxable_Value', 'Total_Invoice_Value', 'Amount_Paid', 'TDS_Deducted',
                                           'ITC_Available', 'ITC_Claimed', 'Tax_Paid_Cash', 'Sales_Invoice_Value')),
bad AS (SELECT c.file_id, count(*) AS n FROM cells c JOIN mc ON c.file_id = mc.file_id AND c.column_name = mc.source_column
        WHERE {_TRIMMED} <> '' AND NOT regexp_full_match({_CLEAN.format(x='value')}, {_NUMBER}) GROUP BY c.file_id),
lines AS (SELECT file_id, count(*) AS n FROM upload_rows GROUP BY file_id)
SELECT f.audit_id, f.file_id, f.doc_type, coalesce(lines.n, 0)::BIGINT AS n_rows, len(f.headers)::INT AS n_columns,
       f.n_bytes > 0 AND len(f.headers) > 0 AS ok,
       CASE WHEN f.n_bytes = 0 THEN 'file is empty' WHEN len(f.headers) = 0 THEN 'file has no header row' END AS error,
       coalesce(bad.n, 0)::BIGINT AS bad_amount_cells
FROM upload_files f LEFT JOIN lines ON lines.file_id = f.file_id LEFT JOIN bad ON bad.file_id = f.file_id
WHERE f.file_name IS NOT NULL AND f.file_name <> ''
"""

AUDIT_SCORECARD = f"""
WITH e AS ({VENDOR_SPEND_EXPOSURE}), q AS ({INVOICE_QUALITY_SCORE}), p AS ({PAYMENT_PATTERNS}),
r AS ({RISK_EXPOSURE}),
fc AS (SELECT audit_id, count(*) AS n FROM ({ALL_FINDINGS}) GROUP BY audit_id),
rc AS (SELECT audit_id, count(*) FILTER (WHERE is_repeat) AS n FROM ({TAG_REPEAT_FINDINGS}) GROUP BY audit_id)
SELECT runs.audit_id, runs.user_id, runs.company_name, runs.audit_period, e.total_spend, e.concentration_pct,
       q.score, q.grade, p.avg_payment_days, p.late_payments, p.weekend_payments, p.bulk_payment_days,
       r.total_exposure, coalesce(fc.n, 0)::BIGINT AS finding_count, coalesce(rc.n, 0)::BIGINT AS repeat_count
FROM audit_runs runs JOIN e USING (audit_id) JOIN q USING (audit_id) JOIN p USING (audit_id) JOIN r USING (audit_id)
LEFT JOIN fc USING (audit_id) LEFT JOIN rc USING (audit_id)
WHERE runs.source = 'registers'
"""


def _token(x: str) -> str:
    return (f"coalesce(TRY_CAST(nullif(regexp_extract(replace(coalesce({x}, ''), ',', ''), '-?[0-9]+\\.?[0-9]*', 0), '')"
            f" AS DECIMAL(20,4)), 0::DECIMAL(20,4))")


UPLOADS_TO_REGISTERS = f"""
WITH acc AS ({ACCEPTED_MAPPINGS}),
spec AS (SELECT acc.*, f.audit_id, f.doc_type, f.headers FROM acc JOIN upload_files f USING (file_id)
         WHERE f.file_name IS NOT NULL AND f.file_name <> ''),
j AS (SELECT spec.*, r.row_id, r.line_no, r.cells,
             CASE WHEN kind = 'direct' THEN coalesce(r.cells[list_position(spec.headers, source_column)], '') END AS text
      FROM upload_rows r JOIN spec USING (file_id))
SELECT audit_id, file_id, doc_type, row_id, line_no, field, text,
  (CASE WHEN kind = 'formula' THEN greatest(
          coalesce(list_sum(list_transform(columns_to_add, lambda c: {_token('cells[list_position(headers, c)]')})), 0)
          - coalesce(list_sum(list_transform(columns_to_subtract, lambda c: {_token('cells[list_position(headers, c)]')})), 0),
          0)
        WHEN field IN ('Taxable_Value', 'Total_Invoice_Value', 'Amount_Paid', 'TDS_Deducted', 'ITC_Available',
                       'ITC_Claimed', 'Tax_Paid_Cash', 'Sales_Invoice_Value') THEN {_money('text')} END)::DECIMAL(20,4) AS amount
FROM j
"""

_VENDOR_KEYS = """
  SELECT upper(regexp_replace(vendor_name, '^\\s+|\\s+$', '', 'g')) AS name_key,
         CASE WHEN regexp_full_match(upper(regexp_replace(vendor_gstin, '^\\s+|\\s+$', '', 'g')),
                                     '[0-9]{{2}}[A-Z]{{5}}[0-9]{{4}}[A-Z][A-Z0-9]Z[A-Z0-9]')
              THEN upper(regexp_replace(vendor_gstin, '^\\s+|\\s+$', '', 'g')) END AS gstin_key
  FROM {t}"""

VENDOR_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
keys AS (SELECT * FROM ({_VENDOR_KEYS.format(t='purchase_register')} UNION ALL
                        {_VENDOR_KEYS.format(t='gstr2b_register')}) WHERE name_key IS NOT NULL AND name_key <> ''),
edges AS (SELECT DISTINCT name_key, gstin_key FROM keys WHERE gstin_key IS NOT NULL),
reach(name_key, gstin_key) AS (
  SELECT name_key, gstin_key FROM edges
  UNION
  SELECT r.name_key, e2.gstin_key FROM reach r JOIN edges e1 ON e1.gstin_key = r.gstin_key
                                   JOIN edges e2 ON e2.name_key = e1.name_key),
named AS (SELECT name_key, min(gstin_key) AS cluster_id, count(DISTINCT gstin_key) AS n_gstins FROM reach GROUP BY name_key),
sizes AS (SELECT cluster_id, count(*) AS n_names FROM named GROUP BY cluster_id),
counts AS (SELECT name_key, count(*) AS n_rows FROM keys GROUP BY name_key)
SELECT c.name_key, n.cluster_id, coalesce(s.n_names, 1)::BIGINT AS n_names, coalesce(n.n_gstins, 0)::BIGINT AS n_gstins,
       c.n_rows::BIGINT AS n_rows
FROM counts c LEFT JOIN named n USING (name_key) LEFT JOIN sizes s ON s.cluster_id = n.cluster_id
"""

_RECON_SIDE = """
  SELECT t.audit_id, coalesce({number}, '') AS invoice_number, coalesce({gstin}, '') AS vendor_gstin, count(*) AS n,
         sum(coalesce({value}, 0))::DECIMAL(30,4) AS amount
  FROM {table} t JOIN ok USING (audit_id) GROUP BY ALL"""
_RECON = {"number": _key("invoice_number"), "gstin": _key("vendor_gstin"), "value": _money("total_invoice_value")}

GST_RECONCILIATION = f"""
WITH ok AS (
  SELECT p.audit_id FROM {_pres('purchase_register', ['invoice_number', 'vendor_gstin', 'total_invoice_value', 'vendor_name'])} p
  JOIN {_pres('gstr2b_register', ['invoice_number', 'vendor_gstin', 'total_invoice_value'])} g USING (audit_id)
  WHERE p.has_invoice_number AND p.has_vendor_gstin AND p.has_total_invoice_value AND p.has_vendor_name
    AND g.has_invoice_number AND g.has_vendor_gstin AND g.has_total_invoice_value),
p AS ({_RECON_SIDE.format(table='purchase_register', **_RECON)}),
g AS ({_RECON_SIDE.format(table='gstr2b_register', **_RECON)})
SELECT audit_id, invoice_number, vendor_gstin,
       CASE WHEN g.n IS NULL THEN 'purchase_only' WHEN p.n IS NULL THEN 'gstr2b_only' ELSE 'matched' END AS status,
       coalesce(p.n, 0) AS purchase_lines, coalesce(g.n, 0) AS gstr2b_lines, coalesce(p.amount, 0) AS purchase_amount,
       coalesce(g.amount, 0) AS gstr2b_amount, coalesce(p.amount, 0) - coalesce(g.amount, 0) AS difference
FROM p FULL JOIN g USING (audit_id, invoice_number, vendor_gstin)
"""

INVOICES_BOOKED_AGAIN = f"""
WITH l AS (
  SELECT r.user_id, r.company_name, {_key('invoice_number')} AS invoice_number, {_key('vendor_gstin')} AS vendor_gstin,
         audit_id, r.requested_at, {_money('total_invoice_value')} AS amount, {_date('invoice_date')} AS day
  FROM purchase_register JOIN audit_runs r USING (audit_id) WHERE r.source = 'registers')
SELECT user_id, company_name, invoice_number, vendor_gstin,
       list_transform(list_sort(list(DISTINCT {{'at': requested_at, 'id': audit_id}})), lambda a: a.id) AS audit_ids,
       count(*) AS lines, sum(coalesce(amount, 0))::DECIMAL(30,4) AS total_amount, min(day) AS first_date, max(day) AS last_date
FROM l WHERE invoice_number <> '' AND vendor_gstin <> ''
GROUP BY ALL HAVING count(DISTINCT audit_id) > 1
"""

FINDINGS_SINCE_LAST_AUDIT = """
WITH a AS (SELECT id, user_id, company_name,
                  lag(id) OVER (PARTITION BY user_id, company_name ORDER BY timestamp, id) AS previous_id
           FROM audits WHERE timestamp IS NOT NULL),
f AS (SELECT audit_id, fingerprint, count(*) AS n FROM audit_findings WHERE fingerprint IS NOT NULL GROUP BY ALL),
k AS (SELECT a.*, f.fingerprint FROM a JOIN f ON f.audit_id IN (a.id, a.previous_id) WHERE previous_id IS NOT NULL
      GROUP BY ALL)
SELECT k.id AS audit_id, k.fingerprint, user_id, company_name, previous_id AS previous_audit_id,
       CASE WHEN p.n IS NULL THEN 'new' WHEN h.n IS NULL THEN 'gone' ELSE 'open' END AS change,
       coalesce(h.n, 0) AS findings, coalesce(p.n, 0) AS previous_findings
FROM k LEFT JOIN f h ON h.audit_id = k.id AND h.fingerprint = k.fingerprint
LEFT JOIN f p ON p.audit_id = k.previous_id AND p.fingerprint = k.fingerprint
"""

_TEXT_FIELDS = ["Invoice_Date", "Invoice_Number", "Vendor_Name", "Vendor_GSTIN", "Has_PO", "Payment_Date", "TDS_Section",
                "Return_Period"]


def _field(name: str) -> str:
    value = "text" if name in _TEXT_FIELDS else "amount"
    return f"max({value}) FILTER (field = '{name}') AS {name.lower()}"


_REGISTER_COLUMNS = ["Invoice_Date", "Invoice_Number", "Vendor_Name", "Vendor_GSTIN", "Taxable_Value",
                     "Total_Invoice_Value", "Has_PO", "Payment_Date", "Amount_Paid", "TDS_Section", "TDS_Deducted",
                     "Return_Period", "ITC_Available", "ITC_Claimed", "Tax_Paid_Cash"]

UPLOAD_REGISTERS = f"""
SELECT audit_id, doc_type, file_id, row_id, line_no, {', '.join(_field(c) for c in _REGISTER_COLUMNS)}
FROM ({UPLOADS_TO_REGISTERS}) JOIN {MISSING_FIELDS_CATALOGUE} USING (doc_type, field)
WHERE doc_type IN ('purchase', 'tds', 'gstr2b', 'gstr3b')
GROUP BY ALL
"""

_TRIMMED_DATE = "regexp_replace(date_text, '^\\s+|\\s+$', '', 'g')"
DATES_BY_COLUMN_ORDER = f"""
WITH texts AS (
    SELECT 'registers' AS source, 'purchase' AS doc_type, row_id, audit_id, invoice_date AS date_text, audit_id AS col FROM purchase_register
    UNION ALL SELECT 'registers', 'gstr2b', row_id, audit_id, invoice_date, audit_id FROM gstr2b_register
    UNION ALL SELECT 'registers', 'tds', row_id, audit_id, payment_date, audit_id FROM tds_register
    UNION ALL SELECT 'uploads', doc_type, row_id, audit_id, CASE doc_type WHEN 'tds' THEN payment_date ELSE invoice_date END, file_id
    FROM ({UPLOAD_REGISTERS}) WHERE doc_type <> 'gstr3b'
), readings AS (
    SELECT *, regexp_full_match({_TRIMMED_DATE}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AS slashes,
           CASE WHEN slashes THEN try_strptime({_TRIMMED_DATE}, '%d/%m/%Y')::DATE END AS d,
           CASE WHEN slashes THEN try_strptime({_TRIMMED_DATE}, '%m/%d/%Y')::DATE END AS m
    FROM texts WHERE date_text IS NOT NULL
), ordered AS (
    SELECT *, count(*) FILTER (d IS NOT NULL AND m IS NULL) OVER (PARTITION BY source, doc_type, col)
            > count(*) FILTER (m IS NOT NULL AND d IS NULL) OVER (PARTITION BY source, doc_type, col) AS day_first
    FROM readings
)
SELECT source, doc_type, row_id, audit_id, date_text,
       CASE WHEN NOT slashes THEN {_date('date_text')} WHEN day_first THEN coalesce(d, m) ELSE coalesce(m, d) END AS date, day_first
FROM ordered
"""


def _registers_of_runs(doc_type: str, table: str, columns: list[str]) -> str:
    """A register with the lines of uploaded files beside the stored ones, under the stored one's name."""
    return f"""{table} AS (
    SELECT row_id, audit_id, {', '.join(columns)} FROM main.{table} WHERE audit_id IN {_REG_RUNS}
    UNION ALL
    SELECT row_id, audit_id, {', '.join(f'CAST({c} AS VARCHAR)' for c in columns)} FROM uploaded
    WHERE doc_type = '{doc_type}' AND audit_id IN (SELECT audit_id FROM audit_runs WHERE source = 'uploads'))"""


AUDIT_CHECK_COVERAGE = f"""
WITH uploaded AS ({UPLOAD_REGISTERS}),
{', '.join(_registers_of_runs(k, *v) for k, v in REGISTER_TABLES.items())},
present AS (SELECT audit_id, doc_type || '.' || unnest(fields) AS field FROM ({REGISTER_FIELD_PRESENCE})),
needed AS (SELECT * FROM (VALUES
    ('DUPLICATE_INVOICE', ['purchase.vendor_name', 'purchase.invoice_number', 'purchase.invoice_date', 'purchase.total_invoice_value']),
    ('INVOICE_WITHOUT_PO', ['purchase.has_po']),
    ('TDS_INCORRECT_DEDUCTION', ['tds.vendor_name', 'tds.tds_section', 'tds.tds_deducted', 'tds.amount_paid']),
    ('TDS_UNKNOWN_SECTION', ['tds.vendor_name', 'tds.tds_section', 'tds.tds_deducted']),
    ('RISKY_ITC', ['purchase.invoice_number', 'purchase.vendor_gstin', 'purchase.total_invoice_value', 'purchase.vendor_name',
                   'gstr2b.invoice_number', 'gstr2b.vendor_gstin', 'gstr2b.total_invoice_value']),
    ('UNCLAIMED_ITC', ['purchase.invoice_number', 'purchase.vendor_gstin', 'purchase.total_invoice_value', 'purchase.vendor_name',
                       'gstr2b.invoice_number', 'gstr2b.vendor_gstin', 'gstr2b.total_invoice_value']),
    ('EXCESS_ITC_CLAIMED', ['gstr2b.total_invoice_value', 'gstr3b.itc_claimed'])) AS t(issue_type, fields)),
checks AS (
    SELECT r.audit_id, n.issue_type, f.present, list_sort(list_filter(n.fields, lambda x: NOT list_contains(coalesce(f.present, []), x))) AS missing
    FROM audit_runs r CROSS JOIN needed n
    LEFT JOIN (SELECT audit_id, list(field) AS present FROM present GROUP BY audit_id) f ON f.audit_id = r.audit_id),
judged AS (
    SELECT *, CASE WHEN audit_id IN (SELECT audit_id FROM ({MANIFEST_VALIDATION}) WHERE NOT valid) THEN 'rejected'
                   WHEN len(missing) > 0 THEN 'skipped'
                   WHEN issue_type = 'TDS_UNKNOWN_SECTION' AND list_contains(present, 'tds.amount_paid') THEN 'not_needed'
                   ELSE 'ran' END AS status
    FROM checks)
SELECT j.audit_id, j.issue_type, j.status, j.missing, CASE WHEN j.status = 'ran' THEN coalesce(c.n, 0) ELSE 0 END AS finding_count
FROM judged j LEFT JOIN (SELECT audit_id, issue_type, count(*) AS n FROM ({ALL_FINDINGS}) GROUP BY ALL) c
    ON c.audit_id = j.audit_id AND c.issue_type = j.issue_type
"""
