"""Physical plans stay JVM-side, partition every window and push scans down."""

import pytest

from ledgerlens.plans import batch, registers, store
from ledgerlens.plans.upload_batch import stage_mappings, upload_audit
from ledgerlens.sources.tables import AuditTables, register_runs
from ledgerlens.streaming.common import latest_per_audit


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(registers.invoices_without_po(spark, small))
    assert "ReadSchema: struct<row_id:bigint,audit_id:bigint,invoice_number:string,vendor_name:string," \
           "total_invoice_value:string,has_po:string>" in plan


def test_top_vendors_limits_before_shuffle(spark, small):
    df = registers.top_vendors(spark, small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_flags_of_audits_move_no_register_line(spark, small):
    t = AuditTables(spark, small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for audits too many to measure small
    try:
        prepared = registers.load_registers(t).restrict(register_runs(t.audit_runs)).prepared().as_dict()
        for name, df in prepared.items():
            assert "SortMergeJoin" not in _plan(df), name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_uploaded_registers_start_from_stored_mappings(spark, small, tmp_path):
    t = AuditTables(spark, small)
    audit = upload_audit(t, stage_mappings(t, t.mapping_proposals, str(tmp_path)))
    for name, df in audit.registers.as_dict().items():
        assert "Window" not in _plan(df), name
        assert "Join" not in _plan(df), f"{name} maps the uploaded lines again"


def test_latest_batch_of_an_audit_moves_no_finding(spark):
    rows = [(1, "old", 0), (1, "new", 1), (2, "only", 0), (1, "new too", 1)]
    findings = spark.createDataFrame(rows, "audit_id bigint, details string, batch_id bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for audits too many to measure small
    try:
        latest = latest_per_audit(findings)
        assert "SortMergeJoin" not in _plan(latest)
        assert sorted(map(tuple, latest.collect())) == [(1, "new"), (1, "new too"), (2, "only")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [batch.audit_report_dataset, batch.audit_scorecard])
def test_figures_need_no_texts_of_tagged_findings(spark, small, monkeypatch, job):
    staged = {}

    def keep(spark, stage, tables):
        staged.update(tables)
        return tables

    for module in (batch, store):
        monkeypatch.setattr(module, "write_all", keep)
    job(spark, small)
    assert staged["tagged"].columns == ["audit_id", "issue_type", "is_repeat"]
