"""Nearest vectors by largest inner product, over learned partitions.

A bounded sample of the vectors gives a neighbour graph, which is cut into parts
of equal size with few links between them.  A small softmax classifier learns to
tell the parts apart from a vector alone.  It files every vector under its most
probable part, and sends a query to as many of its most probable parts as the
sample needed for the wanted recall.  What lies there is compared exactly.

Parts are compared in tiles of bounded size, so neither a large part nor a vector
that occurs very often meets in one task.  Vectors that are null, zero, of another
length than most, or that hold null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.session import checkpoint_dir

#: Vectors that the partitions are learned from.
SAMPLE = 8_192

#: The fewest and the most parts; a table with fewer vectors than LEAST_ROWS is searched whole.
FEWEST_PARTS, PARTS, LEAST_ROWS = 8, 64, 1_024

#: Twice as many parts must leave at most this much of what a query visits: each visit adds partial results,
#: and vectors without clear groups have their neighbours in most parts, however many there are.
WORTHWHILE = 0.75

#: The share of true neighbours within the sample that the probed parts must hold.
WANTED_RECALL = 0.95

CANDIDATES_PER_TILE, QUERIES_PER_TILE = 16_384, 8_192


@dataclass
class Router:
    """Softmax weights over vectors of length one, and how many parts a query visits."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, parts: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        return np.argsort(-_features(vectors) @ self.weights, axis=1, kind="stable")[:, :parts]


def _features(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(vectors))])


def _neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest others of each vector."""
    found = np.empty((len(vectors), k), np.int64)
    for a in range(0, len(vectors), 512):
        near = vectors[a:a + 512] @ vectors.T
        near[np.arange(len(near)), a + np.arange(len(near))] = -np.inf
        found[a:a + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return found


def _balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal size: halves along the widest direction, then moves towards each vector's neighbours."""
    part = np.zeros(len(vectors), np.int64)
    for _ in range(parts.bit_length() - 1):
        split = np.zeros(len(vectors), np.int64)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            split[own[np.argsort(along, kind="stable")[len(own) // 2:]]] = 1
        part = 2 * part + split
    room = int(np.ceil(1.05 * len(vectors) / parts))
    row = np.repeat(np.arange(len(vectors)), graph.shape[1])
    for _ in range(8):
        links = np.bincount(row * parts + part[graph.ravel()], minlength=len(vectors) * parts).reshape(-1, parts)
        gain = links.max(1) - links[np.arange(len(vectors)), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain)]:
            to = links[i].argmax()
            if size[to] < room:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


def best_router(vectors: np.ndarray) -> Router:
    """A router over as many parts as pay: parts are doubled while a query then visits clearly less."""
    best = learn_router(vectors, FEWEST_PARTS)
    share = best.probes / FEWEST_PARTS
    while (parts := 2 * best.weights.shape[1]) <= PARTS:
        finer = learn_router(vectors, parts)
        if finer.probes / parts > WORTHWHILE * share:
            break
        best, share = finer, finer.probes / parts
    return best


def learn_router(vectors: np.ndarray, parts: int) -> Router:
    """Cut the sample's neighbour graph into parts and fit the classifier on them."""
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = _neighbours(vectors, 10)
    part = _balanced_parts(vectors, graph, parts)
    near = np.zeros((len(vectors), parts))  # a vector's target is where it and its neighbours lie
    np.add.at(near, (np.repeat(np.arange(len(vectors)), 11), np.column_stack([part, part[graph]]).ravel()), 1 / 11)
    features = _features(vectors)
    weights, speed, scale = np.zeros((features.shape[1], parts)), 0.0, 0.0
    for step in range(1, 301):
        logits = features @ weights
        p = np.exp(logits - logits.max(1, keepdims=True))
        slope = features.T @ (p / p.sum(1, keepdims=True) - near) / len(vectors) + 1e-6 * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    router = Router(weights, parts)
    ranked = router.ranked(vectors, parts)
    place = np.argsort(ranked, axis=1)  # the rank of each part for each vector
    needed = np.sort(place[np.arange(len(vectors))[:, None], ranked[graph, 0]].ravel())
    router.probes = int(needed[int(np.ceil(WANTED_RECALL * len(needed))) - 1]) + 1
    return router


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query its k nearest of a tile, scores in double precision, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[order])
    _, same = np.unique(rows.view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    by_copy = np.argsort(same, kind="stable")
    turn = np.empty(len(rows), np.int64)
    first = np.append(0, np.flatnonzero(np.diff(same[by_copy])) + 1)
    turn[by_copy] = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    keep = turn <= k  # of equal vectors only the smallest ids can win; one more, as a query skips itself
    rows, ids = rows[keep], ids[order][keep]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)  # more than rounding differs
    for a in range(0, len(queries), 256):
        near = queries[a:a + 256] @ rows.T
        near[query_ids[a:a + 256, None] == ids] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -np.inf)
        for i, row in enumerate(near):
            hit = np.flatnonzero((row >= least[i] - slack[a + i]) & (row > -np.inf))
            scores = (queries[a + i] * rows[hit]).sum(1)
            best = np.lexsort((ids[hit], -scores))[:k]
            yield query_ids[a + i], ids[hit][best], scores[best]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``queries`` picks, its k nearest other rows.

    ``queries`` is a condition on ``id_column``.  Ids should be unique; rows with a null id take no part.
    A query visits further parts until these hold k other vectors, so it gets fewer only if there are no more.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == widths["width"])

    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    router = best_router(_matrix(sample["vector"])) if widths["count"] >= LEAST_ROWS else learn_router(_matrix(sample["vector"]), 1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranked = router.ranked(_matrix(batch.column(1)), router.weights.shape[1]).astype(np.int32)
                own = [parts if asks else parts[:1] for parts, asks in zip(ranked, batch.column(2).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.list_(pa.int32()))], ["id", "vector", "asks", "parts"])

    filed = rows.mapInArrow(file, "id bigint, vector array<double>, asks boolean, parts array<int>").checkpoint()
    stored = filed.select("id", "vector", F.get("parts", F.lit(0)).alias("part"))
    sizes = {part: n for part, n in stored.groupBy("part").count().collect()}  # one row per part
    held = F.array(*[F.lit(sizes.get(part, 0)) for part in range(router.weights.shape[1])])
    visit = lambda so_far, part: F.when((so_far["parts"] < router.probes) | (so_far["rows"] <= k), F.struct(
        (so_far["parts"] + 1).alias("parts"), (so_far["rows"] + F.get(held, part)).alias("rows"))).otherwise(so_far)
    visited = F.aggregate("parts", F.struct(F.lit(0).alias("parts"), F.lit(0).cast("bigint").alias("rows")), visit)["parts"]
    asked = filed.where("asks").select(F.col("id"), "vector", F.explode(F.slice("parts", F.lit(1), visited)).alias("part"))
    tiles = (stored.groupBy("part").agg(F.ceil(F.count("*") / CANDIDATES_PER_TILE).cast("int").alias("across"))
             .join(asked.groupBy("part").agg(F.ceil(F.count("*") / QUERIES_PER_TILE).cast("int").alias("down")), "part"))
    tiles = F.broadcast(tiles)  # one row per part
    slot = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(tiles, "part").select(F.col("id").alias("query"), F.col("vector").alias("asking"), "part", slot("down").alias("i"), every("across").alias("j"))
    right = stored.join(tiles, "part").select("id", "vector", "part", slot("across").alias("j"), every("down").alias("i"))

    def compare(asking: pa.Table, lying: pa.Table) -> pa.Table:
        found = [(np.full(len(ids), q), ids, scores) for q, ids, scores in _best(
            _matrix(asking["asking"]), asking["query"].to_numpy(), _matrix(lying["vector"]), lying["id"].to_numpy(), k)
        ] if asking.num_rows and lying.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    tile = ["part", "i", "j"]
    near = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
