"""Streaming jobs end where the batch jobs end, whatever the arrival order."""

import os

import pandas as pd
import pytest

import oracle
from ledgerlens.plans import batch, uploads
from ledgerlens.streaming import jobs


def _split(src: str, dest: str, name: str, parts: list) -> None:
    """Write the table's rows as several files, one per group of keys."""
    df = pd.read_parquet(os.path.join(src, f"{name}.parquet"))
    for i, mask in enumerate(parts(df)):
        df[mask].to_parquet(os.path.join(dest, f"{name}-{i:02d}.parquet"), index=False)


def _same(a, b):
    assert oracle.rows_of([tuple(r) for r in a.collect()]) == oracle.rows_of([tuple(r) for r in b.collect()])


def test_runs_stream_matches_batch_with_backdated_run_last(spark, small, tmp_path):
    runs = pd.read_parquet(os.path.join(small, "audit_runs.parquet"))
    order = runs.sort_values("requested_at", ascending=False)["audit_id"].tolist()
    # Newest runs arrive first, the oldest (backdated) last, one per batch.
    _split(small, str(tmp_path), "audit_runs", lambda df: [df["audit_id"] == a for a in order])
    got = jobs.audit_runs_stream(spark, small, runs_folder=str(tmp_path), max_files=1)
    _same(got, batch.tag_repeat_findings(spark, small))
    # A restart over the same files adds nothing.
    _same(jobs.audit_runs_stream(spark, small, runs_folder=str(tmp_path), max_files=1), got)


def test_upload_stream_matches_ingest_status(spark, small, tmp_path):
    _split(small, str(tmp_path), "upload_files", lambda df: [df["file_id"] % 3 == k for k in range(3)])
    got = jobs.upload_files_stream(spark, small, files_folder=str(tmp_path), max_files=1)
    _same(got, uploads.ingest_status(spark, small))


@pytest.mark.parametrize("name", ["audit_runs_stream", "fingerprint_counts_stream", "upload_files_stream"])
def test_streams_read_table_folder(spark, small, name):
    assert getattr(jobs, name)(spark, small).count() >= 0
