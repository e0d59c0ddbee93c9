"""Bounded training samples of labelled documents.

A classifier is fitted on at most so many documents of each class, taken by the
hash of their ids, and every example carries the number of labelled documents it
stands for.  Rows of the held-out fold are never among them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Fold(NamedTuple):
    """The share of documents kept out of training: those whose crc32 of the id leaves this remainder."""

    modulus: int
    remainder: int

    def holds(self, id_column: Column) -> Column:
        """True for held-out ids; a null id is held out as well, since no label can belong to it."""
        return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % self.modulus == self.remainder, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, fold: Fold, per_class: int) -> DataFrame:
    """(id, text, label, weight) of up to ``per_class`` documents with label 0 and as many with label 1.

    ``docs`` has columns id and text; ``labels`` has doc_id and the label.  Other labels and nulls are ignored.
    """
    usable = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~fold.holds(F.col("id")))
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    taken = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class)
             .withColumn("weight", F.lit(n / min(n, per_class))) for k, n in sorted(totals.items())]
    if not taken:
        return docs.select("id", "text", F.lit(0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    ids = taken[0] if len(taken) == 1 else taken[0].unionByName(taken[1])
    return docs.join(F.broadcast(ids), "id")  # at most twice per_class ids
