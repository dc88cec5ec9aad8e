"""Streaming audit jobs.

* ``audit_runs_stream``: runs are audited as they arrive. A run's findings are
  computed once; tags are recomputed for every run of the same user and
  company seen so far, so a backdated run that arrives late updates the
  repeat counts of the runs ordered after it. Output rows are upserted on
  (audit_id, issue_type, source_row_id) by batch version.
* ``fingerprint_counts_stream``: per-company fingerprint counts kept current
  as findings are appended, with streaming state in the checkpoint; late rows
  count because no watermark drops them.
* ``upload_files_stream``: uploaded files are turned into cells and a load
  status as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import mapping as mp
from ledgerlens.operators.audit import Registers, all_findings
from ledgerlens.operators.history import tag_repeats
from ledgerlens.operators.registers import with_presence, with_typed_columns
from ledgerlens.plans.store import store_audit_results, write_all
from ledgerlens.sources.tables import AuditTables
from ledgerlens.streaming.common import (latest_per_audit, latest_per_key, read_batches, run_available, state_dir,
                                         stream_table, write_batch)

TAGGED_COLUMNS = ["audit_id", "source_row_id", "issue_type", "vendor", "invoice_number", "amount", "count", "section",
                  "amount_paid", "expected_tds", "tds_deducted", "details", "fingerprint", "past_occurrences",
                  "is_repeat"]
TAGGED_SCHEMA = ("audit_id bigint, source_row_id bigint, issue_type string, vendor string, invoice_number string, "
                 "amount decimal(20,4), count bigint, section string, amount_paid decimal(20,4), "
                 "expected_tds decimal(20,4), tds_deducted decimal(20,4), details string, fingerprint string, "
                 "past_occurrences bigint, is_repeat boolean")
STATUS_SCHEMA = ("audit_id bigint, file_id bigint, doc_type string, n_rows bigint, n_columns int, ok boolean, "
                 "error string, bad_amount_cells bigint")
COUNTS_SCHEMA = "audit_id bigint, fingerprint string, n bigint"
STATUS_COLUMNS = ["audit_id", "file_id", "doc_type", "n_rows", "n_columns", "ok", "error", "bad_amount_cells"]


def _start(stream: DataFrame, process, checkpoint: str):
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_available(q)


def audit_runs_stream(spark: SparkSession, folder: str, runs_folder: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Audit register runs as they land; return the current tagged findings.

    ``runs_folder`` holds the arriving audit_runs files (default: the table
    folder); registers and history are read from ``folder``.
    """
    t = AuditTables(spark, folder)
    base = state_dir(spark, "audit-runs", runs_folder or folder)
    registers = Registers(t.purchase, t.gstr2b, t.tds, t.gstr3b)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_runs = batch.filter(F.col("source") == "registers")
        if new_runs.isEmpty():
            return
        write_batch(new_runs, f"{base}/runs", batch_id)
        # Findings of a run depend only on its registers: typed once, computed once.
        typed = {doc: with_presence(with_typed_columns(df, doc))
                 for doc, df in registers.restrict(new_runs).as_dict().items()}
        found = all_findings(Registers(**write_all(s, f"{base}/typed/batch_id={batch_id}", typed)))
        write_batch(found, f"{base}/findings", batch_id)
        seen_runs = latest_per_audit(s.read.parquet(f"{base}/runs"))
        groups = new_runs.select("user_id", "company_name").distinct()
        affected = seen_runs.join(groups, ["user_id", "company_name"], "left_semi")
        # Only the affected audits' findings are re-tagged; filter before taking latest versions.
        stored = s.read.parquet(f"{base}/findings").join(F.broadcast(affected.select("audit_id")), "audit_id", "left_semi")
        write_batch(tag_repeats(latest_per_audit(stored), affected, t.audits, t.audit_findings), f"{base}/tagged", batch_id)
        tagged = s.read.schema(TAGGED_SCHEMA).parquet(f"{base}/tagged/batch_id={batch_id}")
        # History gets each run once, in the batch that first saw it.
        fresh = tagged.join(F.broadcast(new_runs.select("audit_id")), "audit_id", "left_semi")
        store_audit_results(fresh, new_runs, f"{base}/history", f"stream-{batch_id}")

    _start(stream_table(spark, runs_folder or folder, "audit_runs", max_files), process, f"{base}/checkpoint")
    # Upsert on the finding key: the latest batch that tagged an audit wins.
    return latest_per_audit(read_batches(spark, f"{base}/tagged", TAGGED_SCHEMA)).select(*TAGGED_COLUMNS)


def fingerprint_counts_stream(spark: SparkSession, folder: str, findings_folder: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Per (user, company, fingerprint) counts over appended findings.

    The stream keeps one state row per (audit, fingerprint) and each micro-batch
    writes its updated rows. Audits are joined when the counts are read, so
    findings may arrive before the row of their audit.
    """
    t = AuditTables(spark, folder)
    base = state_dir(spark, "audit-fingerprint-counts", findings_folder or folder)
    audits = t.audits.select(F.col("id").alias("audit_id"), "user_id", "company_name",
                             F.col("timestamp").alias("last_ts"))
    findings = stream_table(spark, findings_folder or folder, "audit_findings", max_files)
    per_audit = (findings.filter(F.col("fingerprint").isNotNull()).groupBy("audit_id", "fingerprint")
                 .agg(F.count(F.lit(1)).alias("n")))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{base}/updates", batch_id)

    q = (per_audit.writeStream.outputMode("update").foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    cur = latest_per_key(read_batches(spark, f"{base}/updates", COUNTS_SCHEMA), ["audit_id", "fingerprint"])
    cur = cur.join(audits, "audit_id")
    return cur.groupBy("user_id", "company_name", "fingerprint").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("audits_seen"),
        F.max("last_ts").alias("last_seen"))


def upload_files_stream(spark: SparkSession, folder: str, files_folder: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Ingest uploaded files as they arrive: cells and per-file load status."""
    t = AuditTables(spark, folder)
    base = state_dir(spark, "upload-files", files_folder or folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = t.upload_rows.join(batch.select("file_id"), "file_id", "left_semi")
        write_batch(mp.upload_cells(batch, rows), f"{base}/cells", batch_id)
        acc = mp.accepted_mappings(t.mapping_proposals, batch)
        write_batch(mp.ingest_status(batch, rows, acc), f"{base}/status", batch_id)

    _start(stream_table(spark, files_folder or folder, "upload_files", max_files), process, f"{base}/checkpoint")
    return latest_per_key(read_batches(spark, f"{base}/status", STATUS_SCHEMA), ["file_id"]).select(*STATUS_COLUMNS)

