"""Linked reports against a comparison of all pairs, and components of long chains."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from civicqa.operators import components
from civicqa.operators.clustering import connected_labels
from civicqa.operators.incidents import linked_reports, whole_number

START = dt.datetime(2025, 6, 1, 22)


def expected(rows: list[tuple]) -> set[tuple]:
    near = lambda a, b: (None not in (*a[1:], *b[1:]) and a[1].lower() == b[1].lower() != "" and (a[3] - b[3])**2 + (a[4] - b[4])**2 <= 500**2
                         and abs(a[2] - b[2]) <= dt.timedelta(hours=24))
    group = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if group[a[0]] != group[b[0]] and near(a, b):
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = set()
    for k, g in group.items():
        keys = {x for x, y in group.items() if y == g}
        if len(keys) > 1:
            found.add((k, g, len(keys), min(r[2] for r in rows if r[0] in keys and r[2])))
    return found


def test_reports_link_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [("a", "Noise", START, 0, 0), ("b", "NOISE", START + dt.timedelta(hours=24), 300, 400), ("c", "noise", START, -300, -401),
            ("d", "Noise", START + dt.timedelta(hours=48, microseconds=1), 300, 400), ("e", "", START, 0, 0), ("f", "", START, 0, 0),
            ("g", None, START, 0, 0), ("h", "Noise", None, 0, 0), ("i", "Noise", START, None, 0), ("a", "Noise", START - dt.timedelta(days=30), 90_000, 0)]
    for i in range(400):
        rows.append((f"k{i % 330}", rng.choice(["Heat", "heat", "Leak"]), START + dt.timedelta(minutes=rng.randint(0, 9000)), rng.randint(-4000, 4000), rng.randint(-1500, 1500)))
    rows += [(f"same{i}", "Leak", START, 77_000, 0) for i in range(50)]
    table = spark.createDataFrame(rows, "unique_key string, complaint_type string, created_at timestamp, x bigint, y bigint")
    found = linked_reports(table).collect()
    assert set(map(tuple, found)) == expected(rows) and len(found) == len(expected(rows))
    assert linked_reports(table.where("false")).collect() == []


def test_only_whole_numbers_count_as_places(spark):
    texts = ["12", "-7", "+7", "1.0", " 3", "3\n", "", None, "9" * 30]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(whole_number(F.col("t"))).collect()] == [12, -7, None, None, None, None, None, None, None]


def test_a_long_chain_of_spellings_takes_few_turns(spark, monkeypatch):
    turns, step = [], components._large_star
    monkeypatch.setattr(components, "_large_star", lambda links: turns.append(1) or step(links))
    form = lambda i: f"f{(i * 37) % 61:02}"
    nodes = spark.createDataFrame([("A", form(i), f"name {i:02}") for i in range(61)] + [("B", form(0), "other"), ("A", "alone", "alone")], "code string, form string, label string")
    edges = spark.createDataFrame([("A", form(i), form(i + 1)) for i in range(60)], "code string, form_a string, form_b string")
    labels = {(r["code"], r["form"]): r["label"] for r in connected_labels(nodes, edges, "code").collect()}
    assert labels == {("A", form(i)): "name 00" for i in range(61)} | {("B", form(0)): "other", ("A", "alone"): "alone"}
    assert len(turns) < 10
