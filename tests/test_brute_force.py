"""Operators checked against plain-Python brute force on small made-up inputs and the odd tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicqa.operators.clustering import name_clusters
from civicqa.operators.ranks import values_at_fractions
from civicqa.plans import jobs
from tests.rows import raw_frame


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_rank_selection_matches_sorting_with_a_hot_group(spark, broadcast_rows):
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([1.0, 2.0, 2.0, 3.5, rnd.random()])) for _ in range(3000)]
    rows += [(g, rnd.random() * 10) for g in ("a", "b", None) for _ in range(rnd.randint(1, 40))]
    rows += [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           values_at_fractions(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, broadcast_rows).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])


def test_response_time_statistics_look_at_each_row_once(spark):
    from civicqa.operators.analyses import response_time_stats
    rows = [("A", 1.5), ("A", 1.5), ("A", 0.1), ("A", 7.0), ("A", None), (None, 2.0), (None, 4.0), ("none", None), ("", 0.0)]
    looked = spark.sparkContext.accumulator(0)

    def seen(row):
        looked.add(1)
        return row

    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(seen), "agency_code string, response_time_hours double")
    found = {r["agency_code"]: tuple(r)[1:] for r in response_time_stats(table).collect()}
    assert looked.value == len(rows)
    assert found == {"A": (5, pytest.approx(2.525), 0.1, 7.0, 1.5), None: (2, 3.0, 2.0, 4.0, 2.0), "none": (1, None, None, None, None), "": (1, 0.0, 0.0, 0.0, 0.0)}


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _form(s: str) -> str:
    return " ".join(s.lower().split())


def _brute_clusters(pairs):
    by_code = defaultdict(set)
    for code, name in pairs:
        if code is not None and name is not None:
            by_code[code].add(name)
    out = {}
    for code, names in by_code.items():
        names = sorted(names)
        parent = {n: n for n in names}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                if _levenshtein(_form(a), _form(b)) <= 2:
                    parent[find(a)] = find(b)
        comps = defaultdict(list)
        for n in names:
            comps[find(n)].append(n)
        for members in comps.values():
            for n in members:
                out[(code, n)] = (min(members), len(members))
    return out


def test_name_clusters_match_brute_force(spark):
    # Made-up spellings: case, spacing, typos, a chain linked only transitively, non-ASCII.
    names = ["Housing Office", "HOUSING  OFFICE", "Housing Ofice", "Housng Ofice", "Housing", "Parks Dept",
             "Parks Dep", "Parks Dpt", "Pars Dp", "Straße Amt", "Strasse Amt", "Straße  amt ", "A", "B", "",
             None]
    pairs = [(code, n) for code in ("X", "Y") for n in names] + [(None, "Housing Office"), ("Z", "Solo")]
    raw = raw_frame(spark, [{"agency": c, "agency_name": n} for c, n in pairs])
    from civicqa.plans.pipeline import build_layers
    staged = build_layers(raw).staged
    staged_pairs = [(r["agency_code"], r["agency_name"]) for r in staged.select("agency_code", "agency_name").collect()]
    got = {(r["agency_code"], r["agency_name"]): (r["cluster_name"], r["cluster_size"])
           for r in name_clusters(staged).collect()}
    assert got == _brute_clusters(staged_pairs)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_linking_edges_are_close_and_connect_like_all_close_pairs(spark, max_edits):
    # Short random strings over two letters share variants widely, so variant groups are large.
    from civicqa.operators.clustering import linking_edges
    rnd = random.Random(11)
    forms = sorted({"".join(rnd.choice("ab") for _ in range(rnd.randint(0, 6))) for _ in range(60)})
    df = spark.createDataFrame([("c", f) for f in forms], "code string, form string")
    edges = [(r["form_a"], r["form_b"]) for r in linking_edges(df, "code", max_edits).collect()]
    assert all(_levenshtein(a, b) <= max_edits for a, b in edges)

    def components(links):
        parent = {f: f for f in forms}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in links:
            parent[find(a)] = find(b)
        groups = defaultdict(set)
        for f in forms:
            groups[find(f)].add(f)
        return sorted(sorted(g) for g in groups.values())
    close = [(a, b) for i, a in enumerate(forms) for b in forms[i + 1:] if _levenshtein(a, b) <= max_edits]
    assert components(edges) == components(close)
    assert set(edges) <= set(close)


def test_name_clusters_on_real_spellings(spark, sf_small):
    staged = jobs.layers(spark, sf_small).staged
    pairs = [(r[0], r[1]) for r in staged.select("agency_code", "agency_name").distinct().collect()]
    got = {(r["agency_code"], r["agency_name"]): (r["cluster_name"], r["cluster_size"])
           for r in jobs.cluster_agency_name_variants(spark, sf_small).collect()}
    assert got == _brute_clusters(pairs)


def test_episodes_match_brute_force(spark, data_root):
    import datetime as dt
    folder = f"{data_root}/sf0.1"
    got = sorted(tuple(r) for r in jobs.recurring_address_episodes(spark, folder).collect())
    latest = jobs.latest_request_versions(spark, folder)
    from civicqa.plans.pipeline import build_layers
    staged = build_layers(latest).staged.select("incident_address", "complaint_type", "created_at").collect()
    groups = defaultdict(list)
    for addr, ctype, created in staged:
        if addr is None or addr.strip(" ") == "" or created is None:
            continue
        key = (" ".join(x for x in addr.strip(" ").split(" ") if x != "").upper()
               if "  " in addr.strip(" ") else addr.strip(" ").upper(), ctype)
        groups[key].append(created)
    want = []
    for (addr, ctype), times in groups.items():
        times.sort()
        start, prev, n = times[0], times[0], 1
        for t in times[1:]:
            if t - prev > dt.timedelta(days=7):
                if n >= 3:
                    want.append((addr, ctype, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        if n >= 3:
            want.append((addr, ctype, start, prev, n))
    assert got == sorted(want)


def test_approximate_percentiles_stay_within_rank_error(spark, sf_small):
    got = {r["complaint_type"]: r for r in jobs.approx_response_time_percentiles(spark, sf_small).collect()}
    fact = jobs.layers(spark, sf_small).fact.where(F.col("response_time_hours").isNotNull())
    values = defaultdict(list)
    for t, h in fact.select("complaint_type", "response_time_hours").collect():
        values[t].append(h)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t]["rows"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[t][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_keys_within_five_percent(spark, sf_small):
    got = jobs.approx_distinct_requests_by_agency(spark, sf_small).collect()
    staged = jobs.layers(spark, sf_small).staged
    exact = {r[0]: (r[1], r[2]) for r in staged.groupBy("agency_code").agg(
        F.count(F.lit(1)), F.count_distinct("unique_key")).collect()}
    close = sum(1 for r in got if abs(r["approx_distinct_keys"] - exact[r["agency_code"]][1])
                <= 0.05 * exact[r["agency_code"]][1])
    assert all(r["rows"] == exact[r["agency_code"]][0] for r in got)
    assert close >= 0.95 * len(got)


def test_top_types_per_borough_are_the_exact_top(spark, sf_small):
    got = jobs.approx_top_complaint_types(spark, sf_small).collect()
    staged = jobs.layers(spark, sf_small).staged
    counts = defaultdict(dict)
    for b, t, n in staged.groupBy("borough", "complaint_type").count().collect():
        counts[b][t] = n
    by_b = defaultdict(list)
    for r in got:
        by_b[r["borough"]].append(r)
    for b, rows in by_b.items():
        assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
        kth = sorted(counts[b].values(), reverse=True)[min(10, len(counts[b])) - 1]
        assert all(counts[b][r["complaint_type"]] == r["est_rows"] for r in rows)
        assert all(r["est_rows"] >= kth for r in rows)


@pytest.mark.parametrize("holdout", [0, 1])
def test_borough_imputation_beats_the_majority_class_on_held_out_rows(spark, sf_small, holdout):
    from civicqa.operators import imputation as imp
    from civicqa.schema import BOROUGHS
    rows = imp.with_evidence(jobs.layers(spark, sf_small).staged).where(F.col("borough").isin(BOROUGHS))
    fold = F.pmod(F.xxhash64("unique_key", "created_at"), F.lit(5)) == holdout
    train, test = rows.where(~fold), rows.where(fold)
    majority = train.groupBy("borough").count().orderBy(F.desc("count")).first()["borough"]
    predicted = imp.predict(test.select("unique_key", "borough", *[c for c in test.columns if c.startswith("_ev_")]),
                            imp.train(train), majority)
    total = predicted.count()
    correct = predicted.where(F.col("predicted_borough") == F.col("borough")).count()
    baseline = test.where(F.col("borough") == majority).count()
    assert total > 0 and correct / total > max(0.5, baseline / total + 0.2)


def test_episodes_split_on_gaps_longer_than_seven_days(spark):
    import datetime as dt
    from civicqa.operators.analyses import address_episodes
    from civicqa.plans.pipeline import build_layers
    day = dt.datetime(2024, 1, 1)
    stamps = [0, 3, 10, 20, 21, 22, 40]
    rows = [{"unique_key": str(i), "incident_address": "1  main st" if i % 2 else " 1 MAIN ST",
             "created_date": (day + dt.timedelta(days=d)).strftime("%Y-%m-%dT%H:%M:%S.000")}
            for i, d in enumerate(stamps)]
    rows.append({"unique_key": "x", "incident_address": "\t", "created_date": "2024-01-02T00:00:00.000"})
    got = [tuple(r) for r in address_episodes(build_layers(raw_frame(spark, rows)).staged)
           .orderBy("episode_start").collect()]
    assert got == [("1 MAIN ST", "Noise", day, day + dt.timedelta(days=10), 3),
                   ("1 MAIN ST", "Noise", day + dt.timedelta(days=20), day + dt.timedelta(days=22), 3)]


def _brute_episodes(rows, gap, min_requests):
    groups = defaultdict(list)
    for addr, ctype, created in rows:
        groups[(addr, ctype)].append(created)
    out = []
    for (addr, ctype), times in groups.items():
        times.sort()
        start, prev, n = times[0], times[0], 0
        for t in times:
            if t - prev > gap:
                out.append((addr, ctype, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((addr, ctype, start, prev, n))
    return sorted((e for e in out if e[4] >= min_requests), key=_episode_order)


def _episode_order(e):
    return e[0], e[1] or "", e[2]


def test_episodes_of_a_hot_address_match_brute_force(spark):
    import datetime as dt
    from civicqa.operators.analyses import address_episodes
    rnd = random.Random(11)
    week = dt.timedelta(days=7)
    slot_edge = dt.datetime(1970, 1, 1) + 2800 * week
    rows = []
    # One address holds most rows, with gaps of exactly seven days and one
    # microsecond more on both sides of slot edges.
    t = slot_edge - dt.timedelta(days=3)
    for _ in range(2500):
        t += rnd.choice([dt.timedelta(minutes=rnd.randint(0, 600)), week, week + dt.timedelta(microseconds=1),
                         dt.timedelta(days=rnd.randint(1, 20))])
        rows.append(("1 MAIN ST", "Noise", t))
    rows += [("1 MAIN ST", "Noise", rows[5][2])] * 3
    for addr in ("2 ELM ST", "3 OAK AVE"):
        for ctype in ("Noise", "Heat", None):
            base = slot_edge + dt.timedelta(days=rnd.randint(-30, 30))
            rows += [(addr, ctype, base + dt.timedelta(hours=rnd.randint(0, 24 * 40))) for _ in range(rnd.randint(1, 9))]
    rows.append(("4 PINE ST", "Heat", dt.datetime(1969, 12, 25)))
    rows += [("4 PINE ST", "Heat", dt.datetime(1969, 12, 25) + d) for d in (week, 2 * week, 3 * week + dt.timedelta(seconds=1))]
    staged = spark.createDataFrame([(a, c, ts) for a, c, ts in rows],
                                   "incident_address string, complaint_type string, created_at timestamp").repartition(5)
    got = sorted((tuple(r) for r in address_episodes(staged).collect()), key=_episode_order)
    assert got == _brute_episodes(rows, week, 3)
    assert len(got) > 10


def test_leaked_pairs_of_one_key_span_several_chunks(spark):
    from civicqa.operators.checks import PAIR_CHUNK, leaked_rows
    clean, dirty = 401, 300
    assert clean * dirty > PAIR_CHUNK
    fact = spark.createDataFrame([("hot",)] * clean + [("a",), ("b",), (None,)], "unique_key string")
    blocked = spark.createDataFrame([("hot",)] * dirty + [("a",), ("a",), ("c",), (None,)], "unique_key string")
    got = {r["unique_key"]: r["n"] for r in leaked_rows(fact, blocked).groupBy("unique_key")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"hot": clean * dirty, "a": 2}


def test_a_long_chain_of_spellings_forms_one_cluster(spark):
    names = [f"b{'a' * (2 * i)}" for i in range(60)] + ["zzzz zzzz"]
    staged = spark.createDataFrame([("X", n) for n in names], "agency_code string, agency_name string")
    got = {r["agency_name"]: (r["cluster_name"], r["cluster_size"]) for r in name_clusters(staged).collect()}
    assert got == {**{n: ("b", 60) for n in names[:60]}, "zzzz zzzz": ("zzzz zzzz", 1)}


def test_attached_flags_keep_null_key_rows_and_multiply_repeated_keys(spark):
    from civicqa.operators.analyses import attach_flags
    fact_rows = [(None, f"n{i}") for i in range(300)] + [("k1", "a"), ("k1", "b"), ("k2", "c"), ("k3", "d")]
    flag_rows = [("k1", True), ("k1", False), ("k2", None), (None, True), ("k4", True)]
    fact = spark.createDataFrame(fact_rows, "unique_key string, note string").repartition(4)
    flagged = spark.createDataFrame(flag_rows, "unique_key string, is_x boolean")
    got = sorted((tuple(r) for r in attach_flags(fact, flagged, ["is_x"]).collect()), key=repr)
    want = []
    for k, note in fact_rows:
        hits = [f for fk, f in flag_rows if k is not None and fk == k]
        want += [(k, note, f) for f in hits] or [(k, note, None)]
    assert got == sorted(want, key=repr)
