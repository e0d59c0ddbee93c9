"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from civicqa.llm import vector_copies


def expected(rows: list[tuple], least: float) -> dict:
    """Links and smallest reachable ids by comparing every pair."""
    usable = {i: (label, np.array(v, np.float32).astype(float)) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: [j for j, (other, w) in usable.items() if j != i and other == label and len(w) == len(v)
                and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= least] for i, (label, v) in usable.items()}
    found = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), ())) - seen
            seen |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(seen), min(seen) == i)
    return found


@pytest.mark.parametrize("width", [1, 3, 24])
def test_links_and_groups_equal_those_of_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(vector_copies, "LEAST_SIDE", 64)
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(400, width))
    for i in range(150, 330):  # near copies, many of them close to the threshold, and chains of copies
        vectors[i] = vectors[rng.integers(0, i)] * rng.uniform(0.5, 2)
        vectors[i] += rng.normal(size=width) * np.linalg.norm(vectors[i]) / np.sqrt(width) * rng.uniform(0.05, 0.5)
    vectors[340:] = vectors[3]
    rows = [(i, v.tolist(), int(i % 7 == 0) if i % 50 else None) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (401, [0.0] * width, 1), (402, [float("nan")] * width, 0), (403, [None] * width, 1),
             (404, [float("inf")] * width, 0), (405, [], 0), (406, [1.0] * (width + 1), 0), (407, [1.0] * (width + 1), 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id int, embedding array<float>, label int, component_id string")
    found = vector_copies.near_duplicate_vectors(table).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == {i: (n, c, k) for i, (n, c, k) in expected(rows, 0.93).items()}
    assert len(found) == len(rows)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    schema = "vec_id bigint, embedding array<double>, label string"
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (3, [1.0, 0.0], "b")]
    found = sorted(map(tuple, vector_copies.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()))
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert vector_copies.near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []


def test_every_near_pair_reaches_the_count():
    rng = np.random.default_rng(9)
    left = rng.normal(size=(1500, 64))
    off = rng.normal(size=left.shape)
    off -= (off * left).sum(1, keepdims=True) * left / (left**2).sum(1, keepdims=True)
    off *= np.linalg.norm(left, axis=1, keepdims=True) / np.linalg.norm(off, axis=1, keepdims=True)
    right = 0.9301 * left + np.sqrt(1 - 0.9301**2) * off  # a cosine barely over the threshold
    i, j = map(np.concatenate, zip(*vector_copies.close_pairs(left, right, 0.93), strict=True))
    assert sorted(i[i == j]) == list(range(1500))
