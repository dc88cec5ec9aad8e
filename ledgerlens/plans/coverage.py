"""Check coverage of all runs, whether their registers are stored or uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import REGISTER_TABLES
from ledgerlens.operators import coverage
from ledgerlens.operators import mapping as mp
from ledgerlens.operators.audit import Registers, all_findings
from ledgerlens.operators.registers import register_field_presence
from ledgerlens.plans.registers import load_registers
from ledgerlens.plans.store import stage_registers
from ledgerlens.plans.upload_batch import stage_mappings, uploaded_registers
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import AuditTables, register_runs, upload_runs


def registers_of_runs(t: AuditTables, accepted: DataFrame, stage: str) -> Registers:
    """The registers of every run: stored ones, and those that accepted mappings make of uploaded files."""
    stored = load_registers(t).restrict(register_runs(t.audit_runs)).as_dict()
    uploaded = uploaded_registers(t.upload_files, t.upload_rows, accepted, stage).restrict(upload_runs(t.audit_runs)).as_dict()
    return Registers(**{k: stored[k].select("row_id", "audit_id", *REGISTER_TABLES[k][1]).unionByName(uploaded[k])
                        for k in REGISTER_TABLES})


def audit_check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and issue type: whether its check ran, the fields it lacked, and what it found.

    Tells clean audits from unchecked ones. Registers of both kinds are typed
    and written once; presence of fields and findings are read from there.
    """
    t, stage = AuditTables(spark, folder), fresh_dir(spark, "coverage")
    registers = stage_registers(spark, registers_of_runs(t, stage_mappings(t, t.mapping_proposals, stage), stage), stage)
    return coverage.audit_check_coverage(t.audit_runs, mp.manifest_validation(t.audit_runs, t.upload_files),
                                         register_field_presence(registers.as_dict()), all_findings(registers))
