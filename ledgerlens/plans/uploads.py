"""Jobs over uploaded files: cells, manifest, ingest status, profiles, mapping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import REGISTER_FIELDS, REGISTER_TABLES
from ledgerlens.operators import mapping as mp
from ledgerlens.operators.amounts import amount_columns
from ledgerlens.operators.registers import DATE_COLUMNS, column_dates
from ledgerlens.plans.store import write_all
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import AuditTables


def _t(spark: SparkSession, folder: str) -> AuditTables:
    return AuditTables(spark, folder)


def accepted(t: AuditTables, profile: str = "strict") -> DataFrame:
    return mp.accepted_mappings(t.mapping_proposals, t.upload_files, profile)


def upload_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return mp.upload_cells(t.upload_files, t.upload_rows)


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return mp.manifest_validation(t.audit_runs, t.upload_files)


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return mp.ingest_status(t.upload_files, t.upload_rows, accepted(t))


def ingest_audit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per audit with uploads: success when any named file loaded, file errors joined in order."""
    t = _t(spark, folder)
    return mp.ingest_audit_status(mp.ingest_status(t.upload_files, t.upload_rows, accepted(t)))


def column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return mp.column_profiles(upload_cells(spark, folder))


def propose_column_mappings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return mp.propose_column_mappings(t.upload_files, column_profiles(spark, folder))


def propose_amount_formulas(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return mp.propose_amount_formulas(t.upload_files, propose_column_mappings(spark, folder))


def formulas_proved_by_values(spark: SparkSession, folder: str) -> DataFrame:
    """Base, tax and total columns of every uploaded file, told by steady ratios between their amounts."""
    t = _t(spark, folder)
    return amount_columns(t.upload_files, t.upload_rows)


def accepted_mappings(spark: SparkSession, folder: str, profile: str = "strict") -> DataFrame:
    return accepted(_t(spark, folder), profile).drop("conf")


def missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return mp.missing_fields(t.upload_files, accepted(t))


def uploads_to_registers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted field of every uploaded line, stored as one long table."""
    t = _t(spark, folder)
    out = out_dir or fresh_dir(spark, "register-values")
    return write_all(spark, out, {"register_values": mp.uploads_to_registers(
        t.upload_files, t.upload_rows, accepted(t))})["register_values"]


def upload_registers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The canonical registers of all uploaded files, each stored as a table; returns them together."""
    t = _t(spark, folder)
    registers = mp.upload_registers(t.upload_files, t.upload_rows, accepted(t))
    stored = write_all(spark, out_dir or fresh_dir(spark, "upload-registers"),
                       {f"{REGISTER_TABLES[doc_type][0]}.parquet": df for doc_type, df in registers.items()})
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored.values())
    fields = dict.fromkeys(f.lower() for doc_type, fields in REGISTER_FIELDS.items() if doc_type in registers for f in fields)
    return together.select("audit_id", "doc_type", "file_id", "row_id", "line_no", *fields)


def dates_by_column_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every date text of the stored and the uploaded registers, read in its column's order of day and month."""
    t = _t(spark, folder)
    uploaded = mp.upload_registers(t.upload_files, t.upload_rows, accepted(t))
    parts = []
    for doc_type, columns in DATE_COLUMNS.items():
        for c in columns:
            for source, df, column in (("registers", t.register(doc_type), "audit_id"), ("uploads", uploaded[doc_type], "file_id")):
                parts.append(df.filter(F.col(c).isNotNull()).select(
                    F.lit(source).alias("source"), F.lit(doc_type).alias("doc_type"), "row_id", "audit_id",
                    F.col(c).alias("date_text"), F.col(column).alias("column")))
    texts = reduce(DataFrame.unionByName, parts)
    return column_dates(texts, "date_text", ["source", "doc_type", "column"]).select(
        "source", "doc_type", "row_id", "audit_id", "date_text", "date", "day_first")


def amount_parse_variants(spark: SparkSession, folder: str) -> DataFrame:
    return mp.amount_parse_variants(_t(spark, folder).purchase)


def file_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mp.file_sample_rows(_t(spark, folder).upload_rows, 3)


def mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    acc = accepted(t)
    return mp.mapping_report(t.upload_files, t.upload_rows, acc, mp.missing_fields(t.upload_files, acc))


def learned_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Learn header-to-field mapping from the accepted proposals and apply it to every file."""
    from ledgerlens.operators import learned
    t = _t(spark, folder)
    prof = mp.column_profiles(mp.upload_cells(t.upload_files, t.upload_rows))
    votes, cents = learned.learn_header_model(learned.training_examples(accepted(t), t.upload_files, prof))
    return learned.apply_header_model(t.upload_files, prof, votes, cents)
