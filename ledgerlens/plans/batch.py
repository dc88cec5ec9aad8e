"""The register audit batch: find, tag against history, store, measure, report.

``RegisterAudit`` wires the operators for one batch of runs. Its DataFrames
are lazy; ``run`` materialises the batch: typed registers are written once to
the batch's stage folder (cutting lineage, so a lost executor recomputes from
files, not from the raw scan), findings and tags are staged the same way, then
history, scorecard and summaries are written. Every write replaces the
batch's own folder or partition, so a rerun after a stop replaces the batch
and never duplicates it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, AuditRules
from ledgerlens.operators import metrics as met
from ledgerlens.operators import risk as rsk
from ledgerlens.operators.audit import Registers, all_findings
from ledgerlens.operators.history import tag_repeats
from ledgerlens.operators.report import (artifact_name, audit_report_dataset as _report,
                                         audit_scorecard as _scorecard)
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import AuditTables, register_runs
from ledgerlens.plans.store import (publish_reports, read_reports, stage_registers, store_audit_results as _store,
                                    store_audits, with_stored, write_all, write_concurrently)

log = logging.getLogger(__name__)

# What figures per audit need of its tagged findings.
TAG_FIGURES = ["audit_id", "issue_type", "is_repeat"]


@dataclass
class RegisterAudit:
    """One batch of audit runs over text registers, with history to tag against."""

    runs: DataFrame
    registers: Registers
    audits: DataFrame
    audit_findings: DataFrame
    rules: AuditRules = field(default_factory=lambda: DEFAULT_RULES)

    @cached_property
    def reg(self) -> Registers:
        return self.registers.restrict(self.runs)

    @cached_property
    def findings(self) -> DataFrame:
        return all_findings(self.reg, self.rules)

    @cached_property
    def tagged(self) -> DataFrame:
        return tag_repeats(self.findings, self.runs, self.audits, self.audit_findings)

    @cached_property
    def exposure(self) -> DataFrame:
        return met.vendor_spend_exposure(self.runs, self.reg.purchase, self.rules)

    @cached_property
    def quality(self) -> DataFrame:
        return met.invoice_quality_score(self.runs, self.reg.purchase, self.rules)

    @cached_property
    def patterns(self) -> DataFrame:
        return met.payment_patterns(self.runs, self.reg.purchase, self.reg.tds, self.rules)

    @cached_property
    def risk(self) -> DataFrame:
        return rsk.risk_exposure(self.runs, self.findings)

    @cached_property
    def summaries(self) -> DataFrame:
        return rsk.category_summaries(self.runs, self.findings)

    @cached_property
    def scorecard(self) -> DataFrame:
        return _scorecard(self.runs, self.exposure, self.quality, self.patterns, self.risk,
                               self.findings, self.tagged)

    @cached_property
    def report(self) -> DataFrame:
        return _report(
            self.runs, self.scorecard, self.exposure, self.patterns, self.risk,
            met.monthly_spend_trend(self.reg.purchase), met.top_vendors(self.reg.purchase, self.rules),
            self.summaries, self.tagged)

    def with_findings(self, stage: str) -> "RegisterAudit":
        """The same batch with its runs, typed registers and findings written
        once under ``stage`` and read back."""
        spark = self.runs.sparkSession
        runs = write_all(spark, stage, {"runs": self.runs})["runs"]
        out = replace(self, runs=runs, registers=stage_registers(spark, self.registers.restrict(runs), stage))
        # The registers are already restricted to the runs.
        out.__dict__["reg"] = out.registers
        out.__dict__["findings"] = write_all(spark, stage, {"findings": out.findings})["findings"]
        return out

    def staged(self, stage: str, tags: list[str] | None = None) -> "RegisterAudit":
        """``with_findings``, and the tags and per-audit metric tables written
        too. Independent writes are submitted together so small stages of
        different tables overlap. ``tags`` names the columns of the tagged
        findings that are needed (default: all); no others are moved."""
        spark, out = self.runs.sparkSession, self.with_findings(stage)
        metrics = {"tagged": out.tagged.select(tags or "*"), "exposure": out.exposure, "quality": out.quality,
                   "patterns": out.patterns, "risk": out.risk, "summaries": out.summaries}
        out.__dict__.update(write_all(spark, stage, metrics))
        return out

    def with_history(self, history_dir: str, batch_id: str) -> "RegisterAudit":
        """The same batch, tagged against what other batches stored as well."""
        spark = self.runs.sparkSession
        return replace(self, audits=with_stored(spark, self.audits, history_dir, "audits", batch_id),
                       audit_findings=with_stored(spark, self.audit_findings, history_dir, "audit_findings", batch_id))

    def run(self, out_dir: str, batch_id: str) -> DataFrame:
        """Stage, write scorecard, summaries and reports, store history; return tagged findings.

        Findings are tagged against the given history and what earlier batches
        have stored under the same ``out_dir``.
        """
        s = self.with_history(f"{out_dir}/history", batch_id).staged(f"{out_dir}/stage/batch_id={batch_id}")
        log.info("batch %s staged", batch_id)
        write_concurrently([(s.scorecard, f"{out_dir}/scorecard/batch_id={batch_id}", "parquet"),
                            (s.summaries, f"{out_dir}/category_summaries/batch_id={batch_id}", "parquet")])
        log.info("batch %s measured", batch_id)
        _store(s.tagged, s.runs, f"{out_dir}/history", batch_id)
        log.info("batch %s stored", batch_id)
        # The audits are stored whatever becomes of their documents.
        try:
            report = write_all(s.runs.sparkSession, f"{out_dir}/stage/batch_id={batch_id}", {"report": s.report})["report"]
            documents = publish_reports(report, f"{out_dir}/reports/batch_id={batch_id}")
            store_audits(s.runs.join(documents.select("audit_id", "report_url"), "audit_id", "left"),
                         f"{out_dir}/history", batch_id)
        except Exception:
            log.exception("batch %s has no reports", batch_id)
        return s.tagged


def register_audit(spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES) -> RegisterAudit:
    t = AuditTables(spark, folder)
    return RegisterAudit(register_runs(t.audit_runs), Registers(t.purchase, t.gstr2b, t.tds, t.gstr3b),
                         t.audits, t.audit_findings, rules)


def tag_repeat_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding of the register runs, fingerprinted and counted against history.

    Registers and findings are written once: tagging reads the findings twice,
    as counts and as rows.
    """
    return register_audit(spark, folder).with_findings(fresh_dir(spark, "findings")).tagged


def audit_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics per register run, from registers and findings staged once."""
    return register_audit(spark, folder).staged(fresh_dir(spark, "scorecard"), TAG_FIGURES).scorecard


def audit_report_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Report data per register run, from registers and findings staged once."""
    return register_audit(spark, folder).staged(fresh_dir(spark, "report"), TAG_FIGURES).report


def audit_registers_batch(spark: SparkSession, folder: str, out_dir: str | None = None,
                          batch_id: str = "registers") -> DataFrame:
    """Audit every register-sourced run in one job and store the results.

    Results go to ``out_dir``, whose earlier batches count as history. Without
    one, a new folder under the session's shared work folder is used.
    Returns the tagged findings of the batch.
    """
    out = out_dir or fresh_dir(spark, "ledger")
    return register_audit(spark, folder).run(out, batch_id)


def store_audit_results(spark: SparkSession, folder: str, out_dir: str | None = None,
                        batch_id: str = "registers") -> DataFrame:
    """Tag the register batch and append it to history; return the appended findings."""
    out = out_dir or fresh_dir(spark, "ledger")
    a = register_audit(spark, folder).with_history(f"{out}/history", batch_id).with_findings(
        f"{out}/stage/batch_id={batch_id}")
    stored = _store(a.tagged, a.runs, f"{out}/history", batch_id)
    return stored.select("audit_id", "issue_type", "details", "fingerprint", "is_repeat")


def publish_audit_reports(spark: SparkSession, folder: str, out_dir: str | None = None,
                          batch_id: str = "registers") -> DataFrame:
    """Write one report document per register run and record where it lies.

    The figures returned are read from the documents, the locations from the
    stored audits. An audit whose document is missing stays stored, without one.
    """
    out = out_dir or fresh_dir(spark, "ledger")
    audit = register_audit(spark, folder)
    audit.run(out, batch_id)
    stored = spark.read.parquet(f"{out}/history/audits/batch_id={batch_id}").select(
        F.col("id").alias("audit_id"), "user_id", "company_name", "report_url")
    documents = read_reports(spark, f"{out}/reports/batch_id={batch_id}", audit.report.schema)
    return stored.join(documents.drop("report_url", "user_id", "company_name"), "audit_id", "left").select(
        "audit_id", "user_id", "company_name",
        artifact_name(F.col("user_id"), F.col("audit_id"), F.col("company_name")).alias("artifact"), "report_url",
        "finding_count", F.col("risk.total_exposure").alias("total_exposure"))
