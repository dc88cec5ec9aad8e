"""Business constants of the audit, gathered in one frozen object.

The values are the audit rules as practised on Indian registers: the TDS rates
per section, the rupee tolerance of a deduction check, the top-N of the vendor
concentration figure, the grade cuts of the PO quality score, the late-payment
and bulk-payment thresholds and the idle period of a subscriber reminder.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class AuditRules:
    # TDS rate per normalised section code: 194C contractors 2%,
    # 194J professional fees 10%, 194I rent 10%.
    tds_rates: dict = field(default_factory=lambda: {"194C": "0.02", "194J": "0.10", "194I": "0.10"})
    # A deduction is flagged when it is off the expected amount by more than this.
    tds_tolerance: str = "1"
    # Vendors counted in the concentration figure.
    top_n: int = 10
    # Letter grades of the PO quality score, highest cut first.
    grade_cuts: tuple = ((95, "A+"), (85, "A"), (70, "B"), (50, "C"))
    grade_floor: str = "F"
    grade_empty: str = "N/A"
    # A payment later than this many days after the invoice is late.
    late_after_days: int = 30
    # A day with at least this many payments is a bulk payment day.
    bulk_payments_per_day: int = 10
    # Subscribers idle for longer than this many days get a reminder.
    idle_days: int = 30


DEFAULT_RULES = AuditRules()

# Canonical fields of each register type, in catalogue order.
REGISTER_FIELDS = {
    "purchase": ["Invoice_Date", "Invoice_Number", "Vendor_Name", "Vendor_GSTIN",
                 "Taxable_Value", "Total_Invoice_Value", "Has_PO"],
    "tds": ["Payment_Date", "Vendor_Name", "Amount_Paid", "TDS_Section", "TDS_Deducted"],
    "gstr2b": ["Invoice_Date", "Invoice_Number", "Vendor_GSTIN", "Total_Invoice_Value", "Vendor_Name"],
    "gstr3b": ["Return_Period", "ITC_Available", "ITC_Claimed", "Tax_Paid_Cash"],
    "vendor_master": ["Vendor_Code", "Vendor_Name", "Vendor_GSTIN", "Vendor_PAN",
                      "Vendor_Address", "Vendor_Bank_Account"],
    "sales_register": ["Invoice_Date", "Invoice_Number", "Customer_Name", "Sales_Invoice_Value"],
}

# Canonical fields that hold money and are typed with the accounting parser.
MONEY_FIELDS = ["Taxable_Value", "Total_Invoice_Value", "Amount_Paid", "TDS_Deducted",
                "ITC_Available", "ITC_Claimed", "Tax_Paid_Cash", "Sales_Invoice_Value"]

# Register types an audit needs before it can run.
REQUIRED_TYPES = ["gstr2b", "purchase", "tds"]

# Register tables as stored: doc_type -> (table name, text columns in table order).
REGISTER_TABLES = {
    "purchase": ("purchase_register", ["invoice_date", "invoice_number", "vendor_name", "vendor_gstin",
                                       "taxable_value", "total_invoice_value", "has_po"]),
    "gstr2b": ("gstr2b_register", ["invoice_date", "invoice_number", "vendor_gstin",
                                   "total_invoice_value", "vendor_name"]),
    "tds": ("tds_register", ["payment_date", "vendor_name", "amount_paid", "tds_section", "tds_deducted"]),
    "gstr3b": ("gstr3b_register", ["return_period", "itc_available", "itc_claimed", "tax_paid_cash"]),
}

# Issue types in report order.
ISSUE_TYPES = ["DUPLICATE_INVOICE", "INVOICE_WITHOUT_PO", "TDS_INCORRECT_DEDUCTION",
               "TDS_UNKNOWN_SECTION", "RISKY_ITC", "UNCLAIMED_ITC", "EXCESS_ITC_CLAIMED"]
