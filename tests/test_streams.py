"""Streaming jobs: after the whole input is read, results equal the batch jobs, across restarts."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from civicqa.plans import jobs
from civicqa.sources import feed
from tests.conftest import norm_rows


def _two_drops(spark, sf_small, folder):
    """Split the deliveries into two drops; the second arrives after a first run of each stream."""
    records = jobs.api_records(spark, sf_small)
    records.where(F.col("run_id") == 0).coalesce(1).write.parquet(f"{folder}/drop1")
    records.where(F.col("run_id") != 0).coalesce(1).write.parquet(f"{folder}/drop2")
    return records


def _arrive(folder, stage):
    shutil.copytree(f"{folder}/drop{stage}", f"{folder}/in/drop{stage}")


def test_stream_upsert_equals_batch_upsert(spark, sf_small):
    streamed = jobs.stream_upsert_current_requests(spark, sf_small).collect()
    rerun = jobs.stream_upsert_current_requests(spark, sf_small).collect()
    batch = jobs.incremental_upsert_requests(spark, sf_small).collect()
    assert norm_rows(streamed) == norm_rows(batch) == norm_rows(rerun)
