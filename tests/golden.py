"""A hand-worked audit of company 'Demo' used by several tests.

The rows are made up for the tests. Registers carry the canonical text
columns; a column a file lacked is null in every row.
"""

import datetime as dt

from ledgerlens.operators.audit import Registers

PURCHASE = [
    (1, "2024-07-01", "INV-1", "Acme", "G1", "1180.00", "Y"),
    (2, "2024-07-01", "INV-1", "Acme", "G1", "1200.00", "yes"),
    (3, "2024-07-15", " inv-2 ", "Acme", "G1", "2360.00", "N"),
    (4, "2024-08-05", "INV-3", "Bolt", "G2", "5900.00", ""),
    (5, "2024-08-20", "INV-4", "Bolt", "G2", "1000.00", "Y "),
    (6, "bad", "INV-5", "Core", "G3", "360.00", "Y"),
    (7, "2024-09-02", "INV-6", "Core", "G3", "500.00", "Y"),
    (8, "2024-09-10", "INV-7", "Core", "G3", "500.00", "Y"),
]
GSTR2B = [(1, "INV-1", "G1", "1180.00"), (2, "INV-2", "g1", "2360.00"), (3, "INV-4", "G2", "999.00"),
          (4, "INV-6", "G3", "500.00"), (5, "INV-7", "G3", "500.00"), (6, "INV-8", "G2", "700.00"),
          (7, "INV-9", "G9", "300.00")]
TDS = [(1, "2024-07-06", "Acme", "10000.00", "194C", "200.00"),
       (2, "2024-08-19", "Acme", "10000.00", " 194j ", "500.00"),
       (3, "2024-09-08", "Bolt", "5000.00", "194I", "600.00"),
       (4, "2024-09-09", "Core", "1000.00", "194C", "21.00"),
       (5, "2024-09-14", "Dune", "2000.00", "194H", "100.00")]
GSTR3B = [(1, "042024", None, "4000.00", None), (2, "052024", None, "3000.00", None)]

P_SCHEMA = ("row_id bigint, audit_id bigint, invoice_date string, invoice_number string, vendor_name string, "
            "vendor_gstin string, taxable_value string, total_invoice_value string, has_po string")
G_SCHEMA = ("row_id bigint, audit_id bigint, invoice_date string, invoice_number string, vendor_gstin string, "
            "total_invoice_value string, vendor_name string")
T_SCHEMA = ("row_id bigint, audit_id bigint, payment_date string, vendor_name string, amount_paid string, "
            "tds_section string, tds_deducted string")
R_SCHEMA = ("row_id bigint, audit_id bigint, return_period string, itc_available string, itc_claimed string, "
            "tax_paid_cash string")
RUN_SCHEMA = ("audit_id bigint, user_id bigint, company_name string, audit_period string, source string, "
              "requested_at timestamp")


def registers(spark, audit_ids=(1,), drop_amount_paid=False) -> Registers:
    """The Demo registers, copied once per audit id (row ids kept distinct)."""
    p, g, t, r = [], [], [], []
    for k, a in enumerate(audit_ids):
        off = 100 * k
        p += [(rid + off, a, d, n, v, gs, None, tot, po) for rid, d, n, v, gs, tot, po in PURCHASE]
        g += [(rid + off, a, None, n, gs, tot, None) for rid, n, gs, tot in GSTR2B]
        t += [(rid + off, a, d, v, None if drop_amount_paid else paid, s, ded) for rid, d, v, paid, s, ded in TDS]
        r += [(rid + off, a, per, av, cl, cash) for rid, per, av, cl, cash in GSTR3B]
    return Registers(spark.createDataFrame(p, P_SCHEMA), spark.createDataFrame(g, G_SCHEMA),
                     spark.createDataFrame(t, T_SCHEMA), spark.createDataFrame(r, R_SCHEMA))


def runs(spark, specs):
    """Runs from (audit_id, user_id, company, day of July 2025)."""
    rows = [(a, u, c, "FY 2024-25", "registers", dt.datetime(2025, 7, day, 10, 0, 0)) for a, u, c, day in specs]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def empty_history(spark):
    audits = spark.createDataFrame([], "id bigint, user_id bigint, company_name string, timestamp timestamp, "
                                       "report_url string")
    findings = spark.createDataFrame([], "id bigint, audit_id bigint, issue_type string, details string, "
                                         "fingerprint string, is_repeat boolean, timestamp timestamp")
    return audits, findings
