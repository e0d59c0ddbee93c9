"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from civicqa.llm import phrases


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    found = []
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if count[p[i:i + k]] <= a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrstéß") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    fixed = [[rng.choice(words) for _ in range(rng.randint(2, 7))] for _ in range(12)]
    rows: list = [(None, "en"), ("", None), ("...", "en"), ("  ", "x")]
    for _ in range(400):
        text = ""
        for _ in range(rng.randint(1, 12)):
            part = rng.choice(fixed) if rng.random() < 0.4 else [rng.choice(words) for _ in range(rng.randint(1, 6))]
            text += rng.choice([" ", "\t", ", ", "\n", "! ", "  "]) + " ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in part)
        rows.append((text, rng.choice(["en", "en", "fr", None])))
    return rows + [("same few words again " * 3000, "en")]


@pytest.mark.parametrize(("group", "common"), [(100, 30), (1 << 20, 65_534)])
def test_phrases_equal_those_of_a_full_count(spark, monkeypatch, group, common):
    monkeypatch.setattr(phrases, "GROUP", group)
    monkeypatch.setattr(phrases, "COMMON", common)
    rows = documents(group)
    table = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(4)
    found = phrases.collocations(table, least=15, top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 15, 40)


def test_products_past_64_bits_stay_exact(spark):
    a, n, left, right = 4_000_000_000_001, 7_000_000_000_000_003, 3_000_000_001, 5_000_000_000_007
    row = spark.createDataFrame([(a, n, left, right)], "a bigint, n bigint, l bigint, r bigint")
    assert row.select(phrases.cut_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)


def test_without_frequent_phrases_there_are_no_rows(spark):
    table = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert phrases.collocations(table).collect() == phrases.collocations(table.where("false")).collect() == []


def test_counts_above_a_long_prefix_stay_whole():
    suffixes = np.array([[1, 1, 1, 2], [2, 2, 3, 0], [3, 0, 0, 0]], np.uint64)
    nodes = {tuple(p): t for codes, total in phrases.subtree_counts(suffixes, np.array([4, 1, 1, 9]), 5, 3) for p, t in zip(codes.tolist(), total.tolist(), strict=True)}
    assert nodes == {(1, 2): 5, (1, 3): 1}
