"""Audits of many months, each month seeing what the months before it stored."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_format
from ledgerlens.operators.audit import Registers
from ledgerlens.operators.history import tag_repeats
from ledgerlens.plans.batch import RegisterAudit, register_audit
from ledgerlens.plans.store import store_audit_results, with_stored, write_all
from ledgerlens.plans.upload_batch import stage_mappings, upload_audit
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import AuditTables

log = logging.getLogger(__name__)


def monthly_audit_cycle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Audit all runs of both sources, one batch per calendar month of the request (UTC).

    Findings depend on the registers alone, so they are found once for all
    runs. Then month after month is tagged against the given history and all
    that earlier months stored, and stored itself: findings first, then every
    run, also those without findings. A month replaces its own folders only.
    After a stop the job is simply run again: months already stored come out
    the same, as a run counts nothing that was requested after it.
    """
    t, out = AuditTables(spark, folder), out_dir or fresh_dir(spark, "ledger")
    stage = f"{out}/stage"
    both = [register_audit(spark, folder), upload_audit(t, stage_mappings(t, t.mapping_proposals, stage), stage)]
    month = utc_format(F.col("requested_at"), "yyyy-MM", spark.conf.get("spark.sql.session.timeZone"))
    runs = reduce(DataFrame.unionByName, [a.runs for a in both]).withColumn("batch_month", month)
    registers = {doc_type: reduce(DataFrame.unionByName, [
                     a.registers.as_dict()[doc_type].select(both[1].registers.as_dict()[doc_type].columns) for a in both])
                 for doc_type in both[0].registers.as_dict()}
    audit = RegisterAudit(runs, Registers(**registers), t.audits, t.audit_findings).with_findings(stage)
    runs, findings = audit.runs, audit.findings

    tagged = []
    for (name,) in runs.select("batch_month").distinct().orderBy("batch_month").collect():
        of_month = runs.filter(F.col("batch_month") == name)
        history = [with_stored(spark, table, f"{out}/history", kind, name)
                   for kind, table in (("audits", t.audits), ("audit_findings", t.audit_findings))]
        rows = tag_repeats(findings.join(of_month, "audit_id", "left_semi"), of_month, *history)
        tagged.append(write_all(spark, f"{out}/tagged", {f"batch_id={name}": rows})[f"batch_id={name}"])
        store_audit_results(tagged[-1], of_month, f"{out}/history", name)
        log.info("month %s stored", name)
    if not tagged:
        tagged = [audit.tagged]
    return reduce(DataFrame.unionByName, tagged).join(runs.select("batch_month", "source", "audit_id"), "audit_id").select(
        "batch_month", "source", *tagged[0].columns)
