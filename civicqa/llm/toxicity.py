"""Toxicity scores by the nearest labelled examples.

Texts are compared by TF-IDF cosine over the terms that mark toxic examples: words, and the first five bytes of longer words, which hold together
inflected forms.  Terms and examples come from a bounded sample of labelled
documents, document frequencies from all documents.

The examples form an inverted index in blocks.  For a text, each block's largest
weights bound the similarity of everything in it, so blocks are read from the
most promising on until no other can hold a nearer example: the nearest ones are
exact.  They vote by similarity, and the toxic votes are turned into a
probability by a rising curve fitted on the examples' votes about each other.

A text without any of the terms, empty or null ones included, gets the rate of
toxic texts among the examples that also have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.llm.labelled import Fold, training_sample
from civicqa.llm.text_arrays import Chunk, byte_table, chunks, find_words, hash_bytes, lower_ascii, mix

#: Labelled examples per class, terms and neighbours: the size of the model.
PER_CLASS, TERMS, NEIGHBOURS = 4_000, 4_096, 15

FOLD = Fold(5, 0)

BLOCK = 128

#: A term must occur in this many examples, this many times as often in toxic as in clean ones, and part them at this chi-squared.
LEAST_EXAMPLES, LEAST_LIFT, LEAST_CHI2 = 3, 3.0, 10.0

_WORD = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_PREFIX, _PREFIX_SALT = 5, np.uint64(0x5851F42D4C957F2D)


def _terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every term occurrence of a chunk, and the text each is in."""
    chunk.data = lower_ascii(chunk.data)
    words, hashes = find_words(chunk, _WORD), hash_bytes(chunk.data)
    row, long = words.rows(), words.end - words.start > _PREFIX
    start = words.start[long]
    return (np.concatenate([hashes(words.start, words.end), mix(hashes(start, start + _PREFIX) ^ _PREFIX_SALT)]).view(np.int64),
            np.concatenate([row, row[long]]))


@dataclass
class Vocabulary:
    """Sorted term hashes and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def counts(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known terms by text: (text, term, times), sorted."""
        if not len(self.terms):
            return (np.zeros(0, np.int64),) * 3
        terms, rows = _terms(chunk)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        cells, times = np.unique(rows[known] * len(self.terms) + at[known], return_counts=True)
        return cells // len(self.terms), cells % len(self.terms), times

    def vectors(self, chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms and weights of each text, of length one where there are any."""
        rows, terms, times = self.counts(chunk)
        weights = (1 + np.log(times)) * self.idf[terms]
        norms = np.sqrt(np.bincount(rows, weights**2, len(chunk)))
        weights = weights / norms[rows]
        limits = np.searchsorted(rows, np.arange(len(chunk) + 1))
        return [(terms[a:z], weights[a:z]) for a, z in zip(limits[:-1], limits[1:], strict=True)]


class Examples:
    """An inverted index of labelled vectors, in blocks of examples with their largest weight per term."""

    def __init__(self, ids: list, labels: np.ndarray, weights: np.ndarray, vectors: list, n_terms: int) -> None:
        # Examples that share their heaviest term lie together, so few blocks look promising at once.
        top = [(v[0][v[1].argmax()], -v[1].max()) if len(v[0]) else (n_terms, 0) for v in vectors]
        order = sorted(range(len(ids)), key=lambda i: (top[i], ids[i]))
        self.ids, self.labels, self.weights = [ids[i] for i in order], labels[order], weights[order]
        self.blocks = max(1, -(-len(order) // BLOCK))
        example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        term = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])
        cell = term * self.blocks + example // BLOCK
        by_cell = np.argsort(cell, kind="stable")
        self.example, self.weight = example[by_cell], weight[by_cell]
        self.limits = np.searchsorted(cell[by_cell], np.arange(n_terms * self.blocks + 1))
        self.largest = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.largest, cell, weight)
        self.largest = self.largest.reshape(n_terms, self.blocks)
        none = np.array([not len(vectors[i][0]) for i in order], bool)
        self.without = float(self.weights[none] @ self.labels[none] / (self.weights[none].sum() + 1))
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, other_than: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples that share a term, nearest first."""
        bounds = weights @ self.largest[terms]
        places, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(scores) == NEIGHBOURS and bounds[block] < least - 1e-12:
                break
            near = np.zeros(BLOCK)
            for cell, w in zip((terms * self.blocks + block).tolist(), weights.tolist(), strict=True):
                a, z = self.limits[cell], self.limits[cell + 1]
                if a < z:
                    near[self.example[a:z] - block * BLOCK] += w * self.weight[a:z]
            hit = np.flatnonzero(near)
            hit = hit[hit + block * BLOCK != other_than]
            places, scores = np.append(places, hit + block * BLOCK), np.append(scores, near[hit])
            best = np.lexsort((places, -scores))[:NEIGHBOURS]
            places, scores = places[best], scores[best]
            least = scores[-1] if len(scores) else 0.0
        return places, scores

    def vote(self, places: np.ndarray, scores: np.ndarray) -> float:
        """Toxic votes, each weighted by similarity, over all that could be cast: a text that is barely like its neighbours gets few."""
        return float(scores @ self.labels[places] / NEIGHBOURS)

    def calibrate(self, vectors: list) -> None:
        """Fit the rising curve from votes to probabilities, each example judged by the others."""
        place = {i: p for p, i in enumerate(self.ids)}
        votes, labels, weights = [], [], []
        for i, (terms, w) in vectors:
            near = self.nearest(terms, w, place[i]) if len(terms) else ((), ())
            if len(near[0]):
                votes.append(self.vote(*near))
                labels.append(self.labels[place[i]])
                weights.append(self.weights[place[i]])
        if votes:
            self.curve = rising_curve(np.array(votes), np.array(labels, float), np.array(weights))

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[dict]]:
        near = self.nearest(terms, weights) if len(terms) else ((), ())
        if not len(near[0]):
            return self.without, []
        evidence = [{"id": self.ids[p], "similarity": s} for p, s in zip(near[0][:3], near[1][:3].tolist(), strict=True)]
        return float(np.interp(self.vote(*near), *self.curve)), evidence


def rising_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted least-squares curve of y over x that never falls, by pooling neighbours that would."""
    pools: list[list[float]] = []  # sum of weights, of weighted y and of weighted x
    for i in np.argsort(x, kind="stable"):
        pools.append([weights[i], weights[i] * y[i], weights[i] * x[i]])
        while len(pools) > 1 and (pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0] or pools[-2][2] / pools[-2][0] >= x[i]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    w, wy, wx = np.array(pools).T
    return wx / w, wy / w


def fit_examples(rows: DataFrame, labels: DataFrame, per_class: int, fold: Fold) -> tuple[Vocabulary, Examples]:
    """The terms and the index, from ``rows`` (id, text) and their labels."""
    sample = training_sample(rows, labels, "toxic", fold, per_class).select("id", "text", "label", "weight")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            terms, in_row = _terms(chunk)
            label = np.asarray(chunk.rows.column(2))[in_row]
            order = np.lexsort((terms, in_row))
            fresh = np.ones(len(terms), bool)
            fresh[1:] = (np.diff(terms[order]) != 0) | (np.diff(in_row[order]) != 0)
            yield pa.RecordBatch.from_arrays([pa.array(terms[order][fresh]), pa.array(label[order][fresh])], ["term", "label"])

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = size.get(0, 0), size.get(1, 0)
    known = np.zeros(0, np.int64)
    if n0 and n1:
        a, b = F.col("toxic"), F.col("seen") - F.col("toxic")  # toxic and clean examples with the term
        chi2 = (n0 + n1) * (a * (n0 - b) - b * (n1 - a)) ** 2 / ((a + b) * (n0 + n1 - a - b + 0.5) * float(n0) * n1)
        parting = (sample.mapInArrow(distinct_terms, "term bigint, label int").groupBy("term")
                   .agg(F.sum("label").cast("double").alias("toxic"), F.count("*").cast("double").alias("seen"))
                   .where((F.col("seen") >= LEAST_EXAMPLES) & (a / n1 >= LEAST_LIFT * b / n0)).select("term", chi2.alias("chi2"))
                   .where(F.col("chi2") >= LEAST_CHI2).orderBy(F.desc("chi2"), "term").limit(TERMS))
        known = np.sort(np.array([r["term"] for r in parting.collect()], np.int64))
    vocabulary = Vocabulary(known, np.ones(len(known)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(len(known), np.int64)
        for chunk in chunks(batches):
            total += len(chunk)
            seen += np.bincount(vocabulary.counts(chunk)[1], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known))), pa.array(np.append(total, seen))], ["term", "n"])

    counted = {r["term"]: r["n"] for r in rows.mapInArrow(frequencies, "term bigint, n bigint").groupBy("term")
               .agg(F.sum("n").alias("n")).collect()}
    vocabulary.idf = np.log((1 + counted.get(-1, 0)) / (1 + np.array([counted.get(i, 0) for i in range(len(known))], float))) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            terms, weights = zip(*vocabulary.vectors(chunk), strict=True)
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), *chunk.rows.columns[2:], pa.array(terms), pa.array(weights)],
                                             ["id", "label", "weight", "terms", "weights"])

    kind = rows.schema["id"].dataType.simpleString()
    found = sample.mapInArrow(vectors, f"id {kind}, label int, weight double, terms array<bigint>, weights array<double>").collect()
    own = [(np.array(r["terms"], np.int64), np.array(r["weights"])) for r in found]
    examples = Examples([r["id"] for r in found], np.array([r["label"] for r in found], float),
                        np.array([r["weight"] for r in found], float), own, len(known))
    examples.calibrate([(r["id"], v) for r, v in zip(found, own, strict=True)])
    return vocabulary, examples


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   per_class: int = PER_CLASS, fold: Fold = FOLD) -> DataFrame:
    """Per document: held_out, score (how likely it is toxic, 0 to 1), predicted, and the nearest examples as evidence."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType
    model = rows.sparkSession.sparkContext.broadcast(fit_examples(rows, labels, per_class, fold))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, examples = model.value
        for chunk in chunks(batches):
            scores, evidence = zip(*(examples.score(*v) for v in vocabulary.vectors(chunk)), strict=True)
            found = pa.array(evidence, pa.list_(pa.struct([("id", chunk.rows.column(0).type), ("similarity", pa.float64())])))
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.array(scores, pa.float64()), found], ["id", "score", "evidence"])

    scored = rows.mapInArrow(score, f"id {kind.simpleString()}, score double, "
                                    f"evidence array<struct<id:{kind.simpleString()},similarity:double>>")
    return scored.select(F.col("id").alias(id_column), fold.holds(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are not predicted to be toxic; columns stay as they are."""
    toxic = score_toxicity(docs, labels, id_column, text_column).where("predicted = 1").select(F.col(id_column).alias("_toxic"))
    return docs.join(toxic, docs[id_column] == toxic["_toxic"], "left_anti")
