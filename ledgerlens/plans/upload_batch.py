"""The upload audit batch: validate, ingest, map, then audit as for registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import mapping as mp
from ledgerlens.operators.audit import Registers
from ledgerlens.plans.batch import RegisterAudit
from ledgerlens.plans.store import write_all
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import AuditTables, upload_runs


def stage_mappings(t: AuditTables, proposals: DataFrame, stage: str, profile: str = "strict") -> DataFrame:
    """The accepted mappings, written once under ``stage``, so that the plans of all registers and reports start from them."""
    return write_all(t.spark, stage, {"accepted_mappings": mp.accepted_mappings(proposals, t.upload_files, profile)})[
        "accepted_mappings"]


def uploaded_registers(files: DataFrame, rows: DataFrame, accepted: DataFrame, stage: str) -> Registers:
    """The registers of all uploaded files as text.

    Their lines are mapped and written once under ``stage``: typing, field
    presence and every rule read them again.
    """
    lines = write_all(rows.sparkSession, stage, {"register_lines": mp.register_lines(files, rows, accepted)})
    return Registers(**{doc_type: mp.as_text(df, doc_type)
                        for doc_type, df in mp.registers_of_lines(lines["register_lines"]).items()})


def upload_audit(t: AuditTables, accepted: DataFrame, stage: str | None = None) -> RegisterAudit:
    """The audit of every valid upload run, from registers written under ``stage`` (default: a new folder)."""
    manifest = mp.manifest_validation(t.audit_runs, t.upload_files)
    runs = upload_runs(t.audit_runs).join(manifest.filter("valid"), "audit_id", "left_semi")
    registers = uploaded_registers(t.upload_files, t.upload_rows, accepted, stage or fresh_dir(t.spark, "uploads"))
    return RegisterAudit(runs, registers, t.audits, t.audit_findings)


def _run(spark: SparkSession, t: AuditTables, proposals: DataFrame, out: str, batch_id: str, profile: str) -> DataFrame:
    files, rows, stage = t.upload_files, t.upload_rows, f"{out}/uploads/batch_id={batch_id}"
    acc = stage_mappings(t, proposals, stage, profile)
    reports = write_all(spark, stage, {
        "manifest": mp.manifest_validation(t.audit_runs, files), "ingest_status": mp.ingest_status(files, rows, acc),
        "mapping_report": mp.mapping_report(files, rows, acc, mp.missing_fields(files, acc))})
    write_all(spark, stage, {"ingest_audit_status": mp.ingest_audit_status(reports["ingest_status"])})
    return upload_audit(t, acc, stage).run(out, batch_id)


def audit_uploads_batch(spark: SparkSession, folder: str, out_dir: str | None = None,
                        batch_id: str = "uploads") -> DataFrame:
    """Audit every valid upload run and store the results like the register batch.

    Writes the manifest check, per-file ingest status (and per-audit status)
    and the mapping report beside the batch, then returns its tagged findings.
    """
    t = AuditTables(spark, folder)
    return _run(spark, t, t.mapping_proposals, out_dir or fresh_dir(spark, "ledger"), batch_id, "strict")


def audit_uploads_unaided(spark: SparkSession, folder: str, out_dir: str | None = None,
                          batch_id: str = "uploads") -> DataFrame:
    """Audit upload runs whose files come without mapping proposals.

    Columns are recognised by their headers and by what their values look like,
    missing totals are computed from base, tax and discount columns, and the
    proposals made so are stored beside the batch.
    """
    t, out = AuditTables(spark, folder), out_dir or fresh_dir(spark, "ledger")

    def stored(name: str, table: DataFrame) -> DataFrame:
        return write_all(spark, f"{out}/uploads/batch_id={batch_id}", {name: table})[name]

    # Each step is read several times by the next one.
    profiles = stored("column_profiles", mp.column_profiles(mp.upload_cells(t.upload_files, t.upload_rows)))
    mappings = stored("column_mappings", mp.propose_column_mappings(t.upload_files, profiles))
    proposals = stored("proposals", mp.as_proposals(mappings, mp.propose_amount_formulas(t.upload_files, mappings)))
    return _run(spark, t, proposals, out, batch_id, "lenient")
