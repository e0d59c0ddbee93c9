"""Periodic runs against a search of every period at every word."""

from __future__ import annotations

import hashlib
import random

import pytest

from civicqa.llm import periodic_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying all periods, each kept only where no shorter one holds."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if j > i and len(stretch) >= max(24, 3 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, len(stretch), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "a b " * 12 + "a", "x " * 300, "é ü " * 40]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            block = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 40))]
            length = rng.randint(1, 5 * len(block))
            words += [block[k % len(block)] for k in range(length)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    thue_morse = [bin(i).count("1") % 2 for i in range(3000)]
    return [*texts, " ".join("ab"[x] for x in thue_morse)]


@pytest.mark.parametrize("tile", [64, 4096])
def test_runs_and_kept_words_equal_those_of_a_full_search(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    rows = list(enumerate(texts()))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic_runs.collapse_periodic_runs(table).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = (text or "").split()
        runs = every_run(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i]["n_words"] == len(words)


def test_a_long_text_is_solved_in_tiles(spark):
    rng = random.Random(4)
    block = [f"w{rng.randint(0, 10**6)}" for _ in range(3000)]
    words = [f"v{k}" for k in range(500)] + [block[k % 3000] for k in range(20_000)] + ["z"] * 30_000 + ["end"]
    found = periodic_runs.collapse_periodic_runs(spark.createDataFrame([("d", " ".join(words))], "doc_id string, text string")).first()
    assert [tuple(r) for r in found["runs"]] == [(500, 20_000, 3000), (20_500, 30_000, 1)]
    assert found["collapsed"].split() == [*words[:3500], "z", "end"]


def test_digests_name_the_run_with_most_periods(spark):
    table = spark.createDataFrame([(1, "q " + "a b " * 20 + "- " + "c " * 24 + "e f g " * 8, "x"), (None, None, "x"), (None, "same", "x")],
                                  "doc_id bigint, text string, n_runs string")
    found = sorted(periodic_runs.digest_runs(periodic_runs.collapse_periodic_runs(table)).collect(), key=lambda r: -r["n_words"])
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(found[0])[2:] == (3, 42, 24, 1, 24_000, sha("1,40,2\n42,24,1\n66,24,3\n"), sha("q a b - c e f g"))
    assert [tuple(r) for r in found[1:]] == [(None, 1, 0, None, None, None, None, sha(""), sha("same")), (None, 0, 0, None, None, None, None, sha(""), sha(""))]
    assert periodic_runs.collapse_periodic_runs(table.where("false")).collect() == []
