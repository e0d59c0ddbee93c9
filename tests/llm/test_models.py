"""Classifiers by held-out accuracy, vector search and components by brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from civicqa.llm import quality, toxicity
from civicqa.llm.nearest_vectors import FEWEST_PARTS, best_router, learn_router, nearest_vectors
from civicqa.operators.components import connected_components


def labelled(spark, n: int = 900):
    """Made-up documents: some with made-up insults, some that repeat one word throughout."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        if not good:
            text = [text[0]] * len(text)
        if toxic:
            text[3:3] = rng.sample(["grobble", "snarkpig", "vilewort", "muckface"], 3)
        rows.append((i, " ".join(text)))
        labels.append((i, good, toxic))
    rows += [(n, None), (n + 1, ""), (None, "text without an id")]
    return (spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame([*labels, (None, 1, 1), (n + 5, None, 7)], "doc_id bigint, quality int, toxic int"))


def test_both_classifiers_are_right_on_documents_they_never_saw(spark):
    docs, labels = labelled(spark)
    for label, scored in (("quality", quality.score_quality(docs, labels)), ("toxic", toxicity.score_toxicity(docs, labels))):
        assert scored.count() == docs.count()
        assert scored.where("score is null or score < 0 or score > 1").count() == 0
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right > 0.95, label
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_without_labels_nothing_counts_as_toxic(spark):
    docs, labels = labelled(spark, 20)
    assert toxicity.drop_toxic(docs, labels.where("false")).count() == docs.count()
    assert quality.score_quality(docs, labels.where("false")).count() == docs.count()


def test_blocks_of_the_index_never_hide_a_nearer_example():
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(700):
        terms = np.sort(rng.choice(50, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    examples = toxicity.Examples(list(range(700)), np.zeros(700), np.ones(700), vectors, 50)
    dense = np.zeros((700, 50))
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    for terms, weights in vectors[:80]:
        _, scores = examples.nearest(terms, weights)
        every = np.sort(dense[:, terms] @ weights)[::-1]
        assert np.allclose(scores, every[:len(scores)]) and len(scores) == min(toxicity.NEIGHBOURS, np.count_nonzero(every))


def test_small_tables_of_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    vectors[40:120] = vectors[0]  # one vector that occurs very often
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 6), (302, [float("nan")] * 6), (303, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (304, [1.0]), (305, []), (None, [1.0] * 6)]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0)
    own = vectors.astype(np.float32).astype(float)
    got: dict = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    assert set(got) == set(range(0, 300, 20))
    for q, near in got.items():
        scores = {i: round(float(own[q] @ own[i]), 9) for i in range(300) if i != q}
        assert near == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:20]


def test_every_query_of_a_large_table_gets_its_neighbours(spark):
    """Tight groups, some far smaller than k, and lone vectors, through the learned partitions."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 12))
    group = np.concatenate([np.repeat(np.arange(16), 130), np.repeat(np.arange(16, 40), 5)])
    vectors = np.concatenate([centres[group] + 0.05 * rng.normal(size=(len(group), 12)), 30 * rng.normal(size=(3, 12))])
    vectors = vectors[rng.permutation(len(vectors))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert set(got) == set(range(0, len(vectors), 20)) and all(set(near) == set(range(1, 21)) for near in got.values())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    held = [np.isin(np.argsort(-scores[q])[:20], list(near.values())).mean() for q, near in got.items()]
    assert np.mean(held) >= 0.9


def test_routed_parts_hold_most_neighbours():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    router = learn_router(vectors[:2000], 8)
    part = router.ranked(vectors, 1)[:, 0]
    queries = vectors[2000:2200]
    near = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    held = [np.isin(part[n], p).mean() for n, p in zip(near, router.ranked(queries, router.probes), strict=True)]
    assert np.mean(held) > 0.9 and router.probes < 8


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    rng.shuffle(links)
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 600)} | {9: 8}


def test_vectors_are_cut_further_only_where_they_form_groups():
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(4000, 32))
    centres = rng.normal(size=(64, 32))
    grouped = centres[rng.integers(0, 64, 4000)] + 0.05 * rng.normal(size=(4000, 32))
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    assert best_router(unit(loose)).weights.shape[1] == FEWEST_PARTS < best_router(unit(grouped)).weights.shape[1]
