"""Loading the audit tables from a folder of Parquet files.

Every table is one Parquet dataset named after it. Reads are lazy; Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import REGISTER_TABLES


class AuditTables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def register(self, doc_type: str) -> DataFrame:
        return self.table(REGISTER_TABLES[doc_type][0])

    @property
    def purchase(self) -> DataFrame:
        return self.register("purchase")

    @property
    def gstr2b(self) -> DataFrame:
        return self.register("gstr2b")

    @property
    def tds(self) -> DataFrame:
        return self.register("tds")

    @property
    def gstr3b(self) -> DataFrame:
        return self.register("gstr3b")

    @property
    def audit_runs(self) -> DataFrame:
        return self.table("audit_runs")

    @property
    def audits(self) -> DataFrame:
        return self.table("audits")

    @property
    def audit_findings(self) -> DataFrame:
        return self.table("audit_findings")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def upload_files(self) -> DataFrame:
        return self.table("upload_files")

    @property
    def upload_rows(self) -> DataFrame:
        return self.table("upload_rows")

    @property
    def mapping_proposals(self) -> DataFrame:
        return self.table("mapping_proposals")


def register_runs(runs: DataFrame) -> DataFrame:
    """Runs whose data is in the register tables."""
    return runs.filter(runs.source == "registers")


def upload_runs(runs: DataFrame) -> DataFrame:
    """Runs whose data arrived as uploaded files."""
    return runs.filter(runs.source == "uploads")
