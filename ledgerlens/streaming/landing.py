"""Auditing upload runs as their files land in a folder.

A file lands as ``<folder>/<audit_id>/<doc_type>/<file_id>/<name>`` and is
complete when it appears. Spark's file stream names each new file once. Its
lines are decoded into the batch's own part of the landed tables, which a
repeated batch replaces. When all new files are decoded, the runs that they
belong to are audited together, if files of all required types are there. So
a run is audited once for all files that landed since the last time, and again
when a later file belongs to it, however many batches the files came in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import mapping as mp
from ledgerlens.operators.audit import Registers
from ledgerlens.operators.history import tag_repeats
from ledgerlens.plans.batch import RegisterAudit
from ledgerlens.plans.store import store_audit_results, write_concurrently
from ledgerlens.plans.upload_batch import uploaded_registers
from ledgerlens.session import folder_exists
from ledgerlens.sources.files import listed_files, read_register_files
from ledgerlens.streaming.common import latest_per_key, read_batches, run_available, state_dir, write_batch

STREAMED = "path string, modificationTime timestamp, length bigint, content binary"
# A line's row id is its file's id followed by so many bits for its number.
LINE_BITS = 28


def _with_ids(df: DataFrame) -> DataFrame:
    parts = F.split("path", "/")
    return df.withColumns({"audit_id": F.element_at(parts, -4).cast("bigint"), "doc_type": F.element_at(parts, -3),
                           "file_id": F.element_at(parts, -2).cast("bigint"), "file_name": F.element_at(parts, -1)})


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of the zero-byte files under ``folder``, which a stream passes over."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return listed_files(spark, folder).join(files.select(F.col("_metadata.file_path").alias("path")), "path", "left_anti").select(
        "path", F.lit(0).cast("bigint").alias("n_bytes"), F.array().cast("array<string>").alias("headers"),
        F.lit(0).cast("bigint").alias("n_lines"), F.lit("file is empty").alias("error"))


class LandedUploads:
    """The landed tables of one folder and what was made of them.

    ``files`` reports every landed file with its headers, number of lines and
    error; ``waiting`` the runs that still lack required files; ``audits`` and
    ``audit_findings`` are the stored results, each audit once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.base = state_dir(spark, "landed-uploads", self.folder)
        self._empty_reported = False

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}")

    @property
    def files(self) -> DataFrame:
        return latest_per_key(self._read("files"), ["file_id"])

    @property
    def lines(self) -> DataFrame:
        return self._read("lines").drop("batch_id")

    @property
    def waiting(self) -> DataFrame:
        return latest_per_key(self._read("manifest"), ["audit_id"]).filter("not valid").select(
            "audit_id", "present_types", "missing_required")

    @property
    def audits(self) -> DataFrame:
        return latest_per_key(self._read("history/audits"), ["id"])

    def _of_latest_audit(self, name: str) -> DataFrame:
        last = self._read("history/audits").groupBy(F.col("id").alias("audit_id")).agg(F.max("batch_id").alias("batch_id"))
        return self._read(name).join(F.broadcast(last), ["audit_id", "batch_id"], "left_semi").drop("batch_id")

    @property
    def audit_findings(self) -> DataFrame:
        return self._of_latest_audit("history/audit_findings")

    @property
    def tagged(self) -> DataFrame:
        return self._of_latest_audit("tagged")

    def decode(self, spark: SparkSession, paths: list[str], batch_id: int) -> None:
        """Write the batch's report and lines. The first batch also reports the new empty files of the whole folder."""
        reports, writes = [], []
        if not self._empty_reported:
            empty = _empty_files(spark, self.folder)
            if folder_exists(spark, f"{self.base}/files"):
                known = spark.read.parquet(f"{self.base}/files").filter(F.col("batch_id") < batch_id)
                empty = empty.join(known, "path", "left_anti")
            reports.append(empty)
        if paths:
            report, lines = read_register_files(spark, paths)
            reports.append(report)
            row_id = F.shiftleft("file_id", LINE_BITS) + F.col("line_no")
            writes.append((_with_ids(lines).select("audit_id", "file_id", row_id.alias("row_id"), "line_no", "cells"),
                           f"{self.base}/lines/batch_id={batch_id}", "parquet"))
        if reports:
            writes.append((_with_ids(reduce(DataFrame.unionByName, reports)), f"{self.base}/files/batch_id={batch_id}", "parquet"))
        write_concurrently(writes)
        self._empty_reported = True

    def audit(self, runs: DataFrame, proposals: DataFrame, audits: DataFrame, findings: DataFrame) -> None:
        """Audit the runs that files have been decoded for since the last audit, and tag their companies' runs anew.

        The results carry the number of the latest batch. ``audited`` gets it
        last, so that an audit that was stopped is done again.
        """
        if not folder_exists(self.spark, f"{self.base}/files"):
            return
        done = read_batches(self.spark, f"{self.base}/audited", "id bigint").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        arrived = self._read("files").filter(F.col("batch_id") > done)
        batch_id = arrived.agg(F.max("batch_id")).first()[0]
        if batch_id is not None:
            touched = runs.filter("source = 'uploads'").join(arrived.select("audit_id").distinct(), "audit_id", "left_semi")
            self._audit(touched, proposals, audits, findings, batch_id)
            write_batch(self.spark.range(1), f"{self.base}/audited", batch_id)

    def _audit(self, runs: DataFrame, proposals: DataFrame, audits: DataFrame, findings: DataFrame, batch_id: int) -> None:
        stage = f"{self.base}/stage/batch_id={batch_id}"
        files = self.files.join(F.broadcast(runs.select("audit_id")), "audit_id", "left_semi")
        write_batch(mp.manifest_validation(runs, files), f"{self.base}/manifest", batch_id)
        valid = self.spark.read.parquet(f"{self.base}/manifest/batch_id={batch_id}").filter("valid")
        ready = runs.join(F.broadcast(valid), "audit_id", "left_semi")
        if ready.isEmpty():
            return
        # Only batches that hold files of these runs are read.
        parts = self._read("files").join(F.broadcast(valid), "audit_id", "left_semi").select("audit_id", "batch_id").distinct()
        rows = self._read("lines").join(F.broadcast(parts), ["audit_id", "batch_id"], "left_semi").drop("audit_id", "batch_id")
        registers = uploaded_registers(files, rows, mp.accepted_mappings(proposals, files, "strict"), stage)
        found = RegisterAudit(ready, registers, audits, findings).with_findings(stage)
        write_batch(found.runs, f"{self.base}/runs", batch_id)
        write_batch(found.findings, f"{self.base}/findings", batch_id)

        # A run counts in the figures of its company's later ones, whatever the order of arrival.
        companies = found.runs.select("user_id", "company_name").distinct()
        last = self._read("runs").groupBy("audit_id").agg(F.max("batch_id").alias("batch_id"))
        affected = self._read("runs").join(last, ["audit_id", "batch_id"], "left_semi").join(
            companies, ["user_id", "company_name"], "left_semi")
        current = self._read("findings").join(F.broadcast(affected.select("audit_id", "batch_id")), ["audit_id", "batch_id"],
                                              "left_semi").drop("batch_id")
        affected = affected.drop("batch_id")
        write_batch(tag_repeats(current, affected, audits, findings), f"{self.base}/tagged", batch_id)
        tagged = self.spark.read.parquet(f"{self.base}/tagged/batch_id={batch_id}")
        store_audit_results(tagged, affected, f"{self.base}/history", str(batch_id))


def audit_landed_uploads(spark: SparkSession, folder: str, runs: DataFrame, proposals: DataFrame, audits: DataFrame,
                         audit_findings: DataFrame, max_files: int = 1000) -> LandedUploads:
    """Audit what has landed under ``folder`` since the last call, decoded ``max_files`` files at a time.

    ``runs`` are the requested runs, ``proposals`` the column mappings of their
    files, ``audits`` and ``audit_findings`` the history to count repeats in.
    """
    landed = LandedUploads(spark, folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Files are listed by a few tasks: one task for each takes longer to start than to run.
        s = batch.sparkSession
        s.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", s.sparkContext.defaultParallelism)
        # The names of one batch's files, ``max_files`` at most.
        landed.decode(s, [r.path for r in batch.collect()], batch_id)

    stream = (spark.readStream.format("binaryFile").schema(STREAMED)
              .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files).load(landed.folder).select("path"))
    run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{landed.base}/checkpoint")
                  .trigger(availableNow=True).start())
    landed.audit(runs, proposals, audits, audit_findings)
    return landed


def landed_findings(landed: LandedUploads) -> DataFrame:
    """The tagged findings of all audited runs; file and line of the source instead of its row id."""
    row = F.col("source_row_id")
    return landed.tagged.select(
        F.shiftright(row, LINE_BITS).alias("file_id"), row.bitwiseAND(F.lit((1 << LINE_BITS) - 1)).alias("line_no"),
        "audit_id", "issue_type", "vendor", "invoice_number", "amount", "count", "section", "amount_paid", "expected_tds",
        "tds_deducted", "details", "fingerprint", "past_occurrences", "is_repeat")
