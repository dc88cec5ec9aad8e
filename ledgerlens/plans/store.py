"""Storing what a batch makes: history, reports and staged tables, idempotently.

History has one folder per batch, ``batch_id=<id>``. A batch replaces its own
folders, findings first and audit rows last, so a retry leaves nothing of a
half-written or earlier run behind, and readers that key on audits never see
findings of an audit that is not stored yet. Finding ids are a hash of the
finding's identity (audit, type, source row), the same on every rerun.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.audit import Registers
from ledgerlens.operators.history import details_json
from ledgerlens.session import folder_exists

log = logging.getLogger(__name__)


def finding_id():
    """Deterministic id of a finding from its identity within the batch."""
    return F.abs(F.xxhash64("audit_id", "issue_type", F.coalesce(F.col("source_row_id"), F.lit(-1))))


def store_audit_results(tagged: DataFrame, runs: DataFrame, history_dir: str, batch_id: str) -> DataFrame:
    """Write the batch's findings then its audit rows under ``history_dir``.

    Returns the stored finding rows of the batch, read back from storage.
    """
    findings = tagged.join(F.broadcast(runs.select("audit_id", "requested_at")), "audit_id").select(
        finding_id().alias("id"), "audit_id", "issue_type", details_json(tagged).alias("details"),
        "fingerprint", "is_repeat", F.col("requested_at").alias("timestamp"))
    folder = f"{history_dir}/audit_findings/batch_id={batch_id}"
    findings.write.mode("overwrite").parquet(folder)
    store_audits(runs, history_dir, batch_id)
    return tagged.sparkSession.read.schema(findings.schema).parquet(folder)


def store_audits(runs: DataFrame, history_dir: str, batch_id: str) -> None:
    """Write the batch's audit rows. Runs may carry the location of their report as ``report_url``."""
    location = F.col("report_url") if "report_url" in runs.columns else F.lit(None).cast("string")
    audits = runs.select(F.col("audit_id").alias("id"), "user_id", "company_name",
                         F.col("requested_at").alias("timestamp"), location.alias("report_url"))
    audits.write.mode("overwrite").parquet(f"{history_dir}/audits/batch_id={batch_id}")


def with_stored(spark: SparkSession, table: DataFrame, history_dir: str, name: str, batch_id: str) -> DataFrame:
    """``table`` and what other batches than ``batch_id`` have stored in history table ``name``."""
    path = f"{history_dir}/{name}"
    if not folder_exists(spark, path):
        return table
    types = dict(table.dtypes) | {"batch_id": "string"}
    stored = spark.read.schema(", ".join(f"`{c}` {t}" for c, t in types.items())).parquet(path)
    return table.unionByName(stored.filter(F.col("batch_id") != batch_id).drop("batch_id"))


def write_concurrently(jobs: list) -> None:
    """Run independent writes ``(df, path, format)`` as concurrent Spark jobs."""
    def write(job):
        df, path, fmt = job
        df.write.mode("overwrite").format(fmt).save(path)

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        list(pool.map(write, jobs))


def write_all(spark: SparkSession, stage: str, tables: dict) -> dict:
    """Write each table to ``stage/<name>`` concurrently and read them back."""
    write_concurrently([(df, f"{stage}/{name}", "parquet") for name, df in tables.items()])
    log.info("staged %s", ", ".join(tables))
    return {name: spark.read.parquet(f"{stage}/{name}") for name in tables}


def write_per_audit(findings: DataFrame, path: str, fmt: str, folders_per_task: int = 500,
                    rows_per_task: int = 1_000_000, **options) -> None:
    """Write ``findings`` with one folder per audit under ``path``.

    Making files takes longer than filling them, so the tasks are as many as
    the folders need. An audit of more than ``rows_per_task`` rows is shared by
    several tasks. Each task puts its own files in place when it ends.
    """
    sizes = findings.groupBy("audit_id").agg(F.count(F.lit(1)).alias("_rows"))
    audits, rows = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    large = F.broadcast(sizes.filter(F.col("_rows") > rows_per_task))
    shares = F.coalesce(F.ceil(F.col("_rows") / rows_per_task), F.lit(1))
    dealt = findings.join(large, "audit_id", "left").withColumn("_share", F.pmod(F.xxhash64("finding_id"), shares))
    (dealt.repartition(1 + audits // folders_per_task + rows // rows_per_task, "audit_id", "_share").drop("_rows", "_share")
     .write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", 2).options(**options)
     .partitionBy("audit_id").format(fmt).save(path))


def publish_reports(report: DataFrame, folder: str, documents_per_task: int = 500) -> DataFrame:
    """Write each audit's report as a JSON document of its own, in a folder named after the audit.

    Replaces what ``folder`` held. When a document cannot be written, the
    reports are written in two halves, and so on down to that document, which
    is left out. Returns the documents as written, with their location.

    Making files takes longer than filling them, so the tasks are as many as
    the documents need, however few partitions the reports came in.
    """
    spark, tasks = report.sparkSession, 1 + report.count() // documents_per_task

    def write(part: DataFrame, mode: str) -> None:
        (part.repartition(tasks, "audit_id").withColumn("of_audit", F.col("audit_id")).write.mode(mode).option("partitionOverwriteMode", "static")
         .partitionBy("of_audit").json(folder))

    def halves(bits: int, value: int) -> None:
        for bit in (0, 1):
            half = F.pmod(F.xxhash64("audit_id"), F.lit(2 << bits)) == value + (bit << bits)
            part = report.filter(half)
            audits = [r.audit_id for r in part.select("audit_id").distinct().limit(2).collect()]
            try:
                if audits:
                    write(part, "append")
            except Exception as e:  # the other reports are written all the same
                if len(audits) == 1:
                    log.error("no report for audit %s: %s", audits[0], e)
                else:
                    halves(bits + 1, value + (bit << bits))

    try:
        write(report, "overwrite")
    except Exception as e:
        log.warning("some reports cannot be written: %s", e)
        write(spark.createDataFrame([], report.schema), "overwrite")  # fails where nothing can be written at all
        halves(0, 0)
    return read_reports(spark, folder, report.schema)


def read_reports(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The report documents under ``folder``, if there are any, with their location as ``report_url``."""
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], schema).withColumn("report_url", F.lit(None).cast("string"))
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(folder).select(
        "*", F.col("_metadata.file_path").alias("report_url"))


def stage_registers(spark: SparkSession, registers: Registers, stage: str) -> Registers:
    """The registers typed and flagged, written once under ``stage``, so that rules never parse text again."""
    return Registers(**write_all(spark, stage, registers.prepared().as_dict()))
