"""Latest versions, state as of a time, history and keyed merges."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civicqa.operators import versions as ver
from civicqa.plans import jobs
from tests.conftest import norm_rows
from tests.rows import LOAD_1, LOAD_2, raw_frame

LOAD_3 = dt.datetime(2025, 7, 4, 2, 0)


def _history_rows(spark):
    return [
        *[{"unique_key": "a", "status": "Open", "_loaded_at": LOAD_1}] * 2,
        {"unique_key": "a", "status": "Open", "_loaded_at": LOAD_2},
        {"unique_key": "a", "status": "Closed", "_loaded_at": LOAD_3},
        {"unique_key": "b", "status": "Open", "_loaded_at": LOAD_2},
        {"unique_key": None, "status": "Open", "_loaded_at": LOAD_3},
    ]


def test_history_merges_unchanged_loads_and_closes_versions(spark):
    raw = raw_frame(spark, _history_rows(spark))
    hist = {(r["unique_key"], r["version"]): r for r in ver.history_versions(raw).collect()}
    assert set(hist) == {("a", 1), ("a", 2), ("b", 1)}
    assert hist[("a", 1)]["valid_from"] == LOAD_1 and hist[("a", 1)]["valid_to"] == LOAD_3
    assert hist[("a", 2)]["is_current"] and hist[("a", 2)]["valid_to"] is None
    assert hist[("b", 1)]["is_current"]


def test_history_built_load_by_load_equals_full_build(spark, sf_small):
    raw = jobs.raw_requests(spark, sf_small)
    loads = sorted(r[0] for r in raw.select("_loaded_at").distinct().collect())
    hist = ver.history_versions(raw.where(F.col("_loaded_at") == loads[0]))
    for load in loads[1:]:
        hist = ver.update_history(hist, raw.where(F.col("_loaded_at") == load)).checkpoint()
    full = ver.history_versions(raw)
    assert norm_rows(hist.collect()) == norm_rows(full.collect())
    assert hist.where("is_current").groupBy("unique_key").count().where("count <> 1").count() == 0


def test_stored_history_job_is_idempotent(spark, sf_small):
    first = jobs.request_history_versions(spark, sf_small).collect()
    second = jobs.request_history_versions(spark, sf_small).collect()
    assert norm_rows(first) == norm_rows(second)
    assert norm_rows(first) == norm_rows(ver.history_versions(jobs.raw_requests(spark, sf_small)).collect())


def test_state_as_of_last_load_equals_latest(spark, sf_small):
    raw = jobs.raw_requests(spark, sf_small)
    last = raw.agg(F.max("_loaded_at")).first()[0]
    assert norm_rows(ver.state_as_of(raw, last).collect()) == norm_rows(ver.latest_versions(raw).collect())
    early = ver.state_as_of(raw, dt.datetime(2025, 7, 2, 2, 0))
    assert early.where(F.col("_loaded_at") > F.lit(dt.datetime(2025, 7, 2, 2, 0))).count() == 0


def test_status_transitions_pair_each_load_with_the_next_one_of_the_key(spark):
    statuses = {"a": [" open", "Closed", "closed "], "b": ["Open", None, "CLOSED"], "c": ["OPEN", "Closed"], "d": ["Pending"], None: ["Open", "Closed"]}
    rows = [{"unique_key": key, "status": status, "_loaded_at": load}
            for key, of_key in statuses.items() for status, load in zip(of_key, [LOAD_1, LOAD_2, LOAD_3])]
    rows.append({"unique_key": "e", "status": "Open", "_loaded_at": LOAD_1})
    rows += [{"unique_key": "e", "status": "Open", "_loaded_at": LOAD_3}] * 2  # misses a load, then lands twice
    rows += [{"unique_key": "f", "status": s, "_loaded_at": load} for s, load in zip(["Open", "Open", "Open"], [LOAD_1, LOAD_2, LOAD_3])]
    got = {tuple(r) for r in ver.status_transitions(raw_frame(spark, rows)).collect()}
    assert got == {("OPEN", "CLOSED", 2, 2), ("CLOSED", "CLOSED", 1, 1), ("OPEN", None, 1, 1), (None, "CLOSED", 1, 1), ("OPEN", "OPEN", 3, 2)}


def _replaced(stored, new):
    return new if stored is None else stored.join(new.select("unique_key"), "unique_key", "left_anti").unionByName(new)


def _stored_rows(spark, path):
    """Rows in each of a keyed table's parts, small ones first."""
    return sorted(spark.read.parquet(str(part)).count() for part in Path(path).glob("part-*"))
