"""Text quality scores from document statistics, by gradient-boosted trees.

Twenty statistics describe a text: its length, the kinds of characters in it, its
words and lines, and how much it repeats itself.  Trees are fitted on a bounded
sample of labelled documents; then every document is scored on its whole text
where it lies, without a shuffle.  A null text is scored as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.llm import boosted_trees
from civicqa.llm.labelled import Fold, training_sample
from civicqa.llm.text_arrays import Chunk, chunks, find_words, hash_bytes

#: Training examples per class.
PER_CLASS = 10_000

FOLD = Fold(3, 1)

#: Kinds of characters that are counted; anything else, such as letters beyond ASCII, is the last kind.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"-()", b"!?",
         b"|<>{}[]=/\\_", b"#$%&*@^~+`"]
_KIND_OF = np.full(256, len(KINDS))
for _k, _chars in enumerate(KINDS):
    _KIND_OF[list(_chars)] = _k


def statistics(chunk: Chunk) -> np.ndarray:
    """One row of statistics for each text of a chunk."""
    n, kinds = len(chunk), len(KINDS) + 1
    lengths = np.diff(chunk.offsets)
    kind = np.bincount(np.repeat(np.arange(n) * kinds, lengths) + _KIND_OF[chunk.data], minlength=n * kinds).reshape(n, kinds)
    words = find_words(chunk)
    count, row = words.counts(), words.rows()
    size = words.end - words.start
    per_row = lambda values: np.bincount(row, values, n)
    hashes = hash_bytes(chunk.data)(words.start, words.end)
    again = np.zeros(len(words), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((hashes, row))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    runs = np.flatnonzero(fresh)
    commonest = np.zeros(n)
    np.maximum.at(commonest, row[order][runs], np.diff(np.append(runs, len(words))))
    some, chars = np.maximum(count, 1), np.maximum(lengths, 1)[:, None]
    ends_plain = _KIND_OF[chunk.data[words.end - 1]] == 0
    starts_upper = _KIND_OF[chunk.data[words.start]] == 1
    mean = per_row(size) / some
    return np.column_stack([
        np.log1p(lengths), np.log1p(count), kind / chars, mean, np.sqrt(np.maximum(per_row(size**2) / some - mean**2, 0)),
        per_row(again) / some, per_row(fresh[np.argsort(order)]) / some, commonest / some, per_row(ends_plain) / some,
        per_row(starts_upper) / some, count / (kind[:, 4] + 1)])


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  per_class: int = PER_CLASS, fold: Fold = FOLD) -> DataFrame:
    """Per document: held_out, score (how likely label 1 is, 0 to 1) and predicted."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            stats = statistics(chunk)
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns[2:], pa.array(list(stats))], ["label", "weight", "stats"])

    sample = training_sample(rows, labels, "quality", fold, per_class).select("id", "text", "label", "weight")
    fitted = sample.mapInArrow(measure, "label int, weight double, stats array<double>").toPandas().sort_values(
        ["label", "weight", "stats"], key=lambda c: c.map(tuple) if c.name == "stats" else c)
    width = statistics(next(chunks(iter([pa.RecordBatch.from_pydict({"text": [""]})])))).shape[1]
    forest = boosted_trees.fit(np.array(fitted["stats"].tolist(), float).reshape(-1, width),
                               fitted["label"].to_numpy(float), fitted["weight"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.array(forest.probabilities(statistics(chunk)))], ["id", "score"])

    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), fold.holds(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
