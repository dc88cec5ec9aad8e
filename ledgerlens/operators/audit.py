"""All findings of an audit from its four registers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, AuditRules
from ledgerlens.operators.findings import (duplicate_invoices, invoices_without_po, tds_incorrect_deductions,
                                           tds_unknown_sections, union_findings)
from ledgerlens.operators.reconcile import excess_itc_claimed, itc_mismatches
from ledgerlens.operators.registers import with_presence, with_typed_columns


@dataclass
class Registers:
    """The text registers of a set of audits, keyed by ``audit_id`` and ``row_id``."""

    purchase: DataFrame
    gstr2b: DataFrame
    tds: DataFrame
    gstr3b: DataFrame

    def restrict(self, audits: DataFrame) -> "Registers":
        """Only the rows of the given audits (a semi join on audit_id that moves no line)."""
        keep = F.broadcast(audits.select("audit_id"))
        return Registers(*[df.join(keep, "audit_id", "left_semi")
                           for df in (self.purchase, self.gstr2b, self.tds, self.gstr3b)])

    def prepared(self) -> "Registers":
        """Registers with typed twins and presence flags, for operators to share."""
        d = {k: with_presence(with_typed_columns(v, k)) for k, v in self.as_dict().items()}
        return Registers(**d)

    def as_dict(self) -> dict:
        return {"purchase": self.purchase, "gstr2b": self.gstr2b, "tds": self.tds, "gstr3b": self.gstr3b}


def purchase_findings(purchase: DataFrame) -> list[DataFrame]:
    return [duplicate_invoices(purchase), invoices_without_po(purchase)]


def tds_findings(tds: DataFrame, rules: AuditRules = DEFAULT_RULES) -> list[DataFrame]:
    return [tds_incorrect_deductions(tds, rules), tds_unknown_sections(tds, rules)]


def all_findings(reg: Registers, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Bag union of every finding type over the wide finding schema."""
    reg = reg.prepared()
    return union_findings(*purchase_findings(reg.purchase), *tds_findings(reg.tds, rules),
                          *itc_mismatches(reg.purchase, reg.gstr2b), excess_itc_claimed(reg.gstr2b, reg.gstr3b))
