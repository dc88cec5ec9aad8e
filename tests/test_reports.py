"""A report that cannot be written stops no other, and the folders of audits are dealt to many tasks."""

from pyspark.sql import functions as F

from ledgerlens.plans.store import publish_reports, write_per_audit


def test_other_reports_are_written(spark, tmp_path):
    reports = spark.range(9).select(F.col("id").alias("audit_id"), F.lit("old").alias("text"))
    assert publish_reports(reports, str(tmp_path / "reports")).count() == 9
    text = F.when(F.col("audit_id") == 4, F.raise_error(F.lit("made to fail"))).otherwise("new")
    written = publish_reports(reports.withColumn("text", text.cast("string")), str(tmp_path / "reports")).collect()
    assert sorted((r.audit_id, r.text) for r in written) == [(i, "new") for i in range(9) if i != 4]
    for r in written:
        assert spark.read.json(r.report_url).first().text == "new"


def test_documents_are_dealt_to_many_tasks(spark, tmp_path):
    reports = spark.range(40).coalesce(1).select(F.col("id").alias("audit_id"), F.lit("text").alias("text"))
    written = publish_reports(reports, str(tmp_path / "reports"), documents_per_task=5).collect()
    assert sorted(r.audit_id for r in written) == list(range(40))
    assert len({f.name.split("-")[1] for f in tmp_path.glob("reports/*/part-*")}) > 3


def test_folders_of_audits_are_dealt_to_many_tasks(spark, tmp_path):
    # Audit 0 has 93 rows, the others one each.
    findings = spark.range(100).select(F.col("id").alias("finding_id"), F.greatest(F.col("id") - 92, F.lit(0)).alias("audit_id"))
    write_per_audit(findings, str(tmp_path), "parquet", folders_per_task=1, rows_per_task=20)
    written = spark.read.parquet(str(tmp_path))
    assert sorted(map(tuple, written.select("finding_id", "audit_id").collect())) == [(i, max(i - 92, 0)) for i in range(100)]
    files = {(f.parent.name, f.name.split("-")[1]) for f in tmp_path.glob("*/part-*")}
    assert len({task for _, task in files}) > 3
    assert sum(audit == "audit_id=0" for audit, _ in files) > 1
