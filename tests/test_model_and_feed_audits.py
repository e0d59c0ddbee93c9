"""Held-out model accuracy, delivery lag, check-report history, stale open requests and resolution templates, checked by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicqa.operators import imputation as imp
from civicqa.plans import jobs
from civicqa.schema import BOROUGHS
from tests.conftest import norm_rows


def _brute_holdout(rows, folds_out, min_support=imp.MIN_SUPPORT):
    """Train and score the vote model in plain Python on (fold, borough, evidence...) rows."""
    names = list(imp.evidence_columns())
    train = [r for r in rows if not r["_in_fold"]]
    test = [r for r in rows if r["_in_fold"]]
    by_borough = Counter(r["borough"] for r in train)
    majority = sorted(by_borough.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    model = {}
    for n in names:
        counts = defaultdict(Counter)
        for r in train:
            if r[f"_ev_{n}"] is not None:
                counts[r[f"_ev_{n}"]][r["borough"]] += 1
        model[n] = {}
        for value, c in counts.items():
            best_n, best_b = max((k, b) for b, k in c.items())
            support = sum(c.values())
            model[n][value] = (best_n / support, support, n, best_b)
    out = defaultdict(lambda: [0, 0, 0])
    for r in test:
        options = [model[n].get(r[f"_ev_{n}"]) for n in names]
        options = [o for o in options if o is not None and o[1] >= min_support]
        evidence, guess = (max(options)[2], max(options)[3]) if options else ("overall", majority)
        for group in (evidence, "all"):
            out[group][0] += 1
            out[group][1] += guess == r["borough"]
            out[group][2] += r["borough"] == majority
    return {g: (n, hit, hit / n, base / n) for g, (n, hit, base) in out.items()}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_holdout_accuracy_matches_plain_python(spark, request, data_root, folder):
    data = f"{data_root}/odd" if folder == "odd" else request.getfixturevalue("sf_small")
    staged = jobs.layers(spark, data).staged
    rows = [r.asDict() for r in imp.with_evidence(staged).where(F.col("borough").isin(BOROUGHS)).select(
        "borough", *[f"_ev_{n}" for n in imp.evidence_columns()],
        (F.pmod(F.xxhash64("unique_key", "created_at"), F.lit(5)) == 0).alias("_in_fold")).collect()]
    expected = _brute_holdout(rows, 5)
    got = {r["evidence"]: (r["held_out_rows"], r["correct"], r["accuracy"], r["majority_accuracy"])
           for r in imp.holdout_accuracy(staged).collect()}
    assert set(got) == set(expected)
    for g, (n, hit, acc, base) in expected.items():
        assert got[g][:2] == (n, hit)
        assert math.isclose(got[g][2], acc) and math.isclose(got[g][3], base)


def test_holdout_accuracy_beats_the_majority_class(spark, sf_small):
    total = {r["evidence"]: r for r in jobs.borough_imputation_accuracy(spark, sf_small).collect()}["all"]
    assert total["held_out_rows"] > 0
    assert total["accuracy"] > max(0.5, total["majority_accuracy"] + 0.2)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_delivery_lag_matches_sorting_per_hour(spark, request, data_root, folder):
    from civicqa.functions.parse import parse_timestamp
    from civicqa.functions.timing import elapsed_micros
    data = f"{data_root}/odd" if folder == "odd" else request.getfixturevalue("sf_small")
    records = jobs.api_records(spark, data)
    created = parse_timestamp(F.get_json_object("payload", "$.created_date"), strict=False)
    per_row = records.select(F.date_trunc("hour", "fetched_at").alias("h"),
                             elapsed_micros(created, F.col("fetched_at")).alias("lag")).collect()
    groups = defaultdict(list)
    for h, lag in per_row:
        groups[h].append(lag)
    expected = []
    for h, lags in groups.items():
        timed = sorted(x for x in lags if x is not None)

        def at(q):
            return timed[max(math.ceil(q * len(timed)), 1) - 1] / 3.6e9 if timed else None
        expected.append((h, len(lags), len(timed), sum(1 for x in timed if x < 0), at(0.5), at(0.9),
                         max(timed) / 3.6e9 if timed else None))
    got = jobs.delivery_lag_by_fetch_hour(spark, data).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_check_report_history_appends_each_run(spark, sf_tiny):
    first = jobs.check_report_history(spark, sf_tiny).collect()
    second = jobs.check_report_history(spark, sf_tiny).collect()
    report = {r["check_id"]: tuple(r) for r in jobs.run_check_suite(spark, sf_tiny).collect()}
    runs = sorted({r["run_at"] for r in second})
    assert len(runs) == len({r["run_at"] for r in first}) + 1
    for run in runs[-2:]:
        rows = [r for r in second if r["run_at"] == run]
        assert {r["check_id"]: tuple(r)[1:8] for r in rows} == report
    latest = [r for r in second if r["run_at"] == runs[-1]]
    assert all(r["failures_change"] == 0 for r in latest)
    earliest = [r for r in second if r["run_at"] == runs[0]]
    assert all(r["failures_change"] is None for r in earliest)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_stale_open_requests_match_plain_python(spark, request, data_root, folder):
    import datetime as dt
    data = f"{data_root}/odd" if folder == "odd" else request.getfixturevalue("sf_small")
    rows = jobs.layers(spark, data).flagged.select(
        "community_board", "created_at", "closed_at", "response_time_hours", "is_timeline_inverted",
        "is_response_time_outlier", "is_geocoding_failed", "is_missing_resolution").collect()
    closures, open_rows = defaultdict(list), defaultdict(list)
    for r in rows:
        blocked = r["is_timeline_inverted"] or r["is_response_time_outlier"] or r["is_geocoding_failed"]
        if r["response_time_hours"] is not None and not blocked and not r["is_missing_resolution"]:
            closures[r["community_board"]].append(r["response_time_hours"])
        if r["closed_at"] is None:
            open_rows[r["community_board"]].append(r["created_at"])
    as_of = jobs.BACKLOG_AS_OF.replace(tzinfo=None)
    expected = []
    for board, created in open_rows.items():
        hours = sorted(closures.get(board, []))
        threshold = hours[max(math.ceil(0.9 * len(hours)), 1) - 1] if hours else None
        ages = [((as_of - c) // dt.timedelta(microseconds=1)) / 3.6e9 for c in created if c is not None]
        stale = sum(1 for a in ages if threshold is not None and a > threshold)
        expected.append((board, len(created), stale, min((c for c in created if c is not None), default=None), len(hours), threshold))
    got = jobs.stale_open_requests_by_board(spark, data).collect()
    assert norm_rows(got) == norm_rows(expected)


def _template(text):
    import re
    masked = re.sub(r"[0-9]+", "<n>", re.sub(r"\b[0-9]{1,4}[/-][0-9]{1,2}[/-][0-9]{1,4}\b", "<date>", text))
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", masked).strip(" ")


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_resolution_templates_match_plain_python(spark, request, data_root, folder):
    data = f"{data_root}/odd" if folder == "odd" else request.getfixturevalue("sf_small")
    rows = jobs.layers(spark, data).staged.select("agency_code", "status", "resolution_description").collect()
    counts = defaultdict(Counter)
    for agency, status, text in rows:
        if status == "CLOSED" and text is not None and text.strip(" ") != "":
            counts[agency][_template(text)] += 1
    expected = []
    for agency, c in counts.items():
        total = sum(c.values())
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(agency, i, t, n, n / total, len(c)) for i, (t, n) in enumerate(ranked, 1)]
    got = jobs.resolution_text_templates(spark, data).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_top_k_per_group_equals_a_plain_ranking_with_a_hot_group(spark):
    import random
    from civicqa.operators.ranks import top_k_per_group
    rnd = random.Random(3)
    rows = [("hot", f"t{i}", rnd.randint(1, 50)) for i in range(2000)]
    rows += [(g, f"t{i}", rnd.randint(1, 5)) for g in ("a", None) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, t string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("t").asc()], 5, spread=16, item=["t"]).collect()
    groups = defaultdict(list)
    for g, t, n in rows:
        groups[g].append((t, n))
    expected = [(g, t, n, i) for g, items in groups.items()
                for i, (t, n) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:5], 1)]
    assert norm_rows(got) == norm_rows(expected)
