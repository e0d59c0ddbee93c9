"""Passages of 50 words that repeat an earlier document, by prefix-partitioned suffix trees.

Suffixes of word sequences are grouped by a prefix: the anchor run of ten words
that their first 50 words contain, or all 50 where too many share the anchor.  Each
group fits in memory and forms one subtree.  Its nodes at the depth of a window
are found by doubling: the node of 2d words is named by the nodes of its two
halves.  An internal node that deep, one with several leaves, is a repeat; every
leaf of another than its smallest document is a window to remove.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.llm.repeats import Stretches, remove_repeats
from civicqa.llm.text_arrays import find_words, hash_bytes

WINDOW, PREFIX = 50, 10


def _nodes(values: np.ndarray, depth: int) -> np.ndarray:
    """For every position the tree node that its first ``depth`` values lead to, numbered in lexicographic order."""
    node, span = np.unique(values, return_inverse=True)[1], 1
    while span < depth:
        step = min(span, depth - span)
        node = np.unique(node[:-step] * (node.max() + 1) + node[step:], return_inverse=True)[1]
        span += step
    return node


def repeated_windows(group: Stretches, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, window start) of the windows that a smaller document also has."""
    words = find_words(group.chunk)
    node = _nodes(hash_bytes(group.chunk.data)(words.start, words.end), width)
    row = np.repeat(np.arange(len(group.n)), group.n)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(group.n) - group.n, group.n)
    leaf = node[words.offsets[row] + turn]
    smallest = np.full(leaf.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, leaf, group.id[row])
    again = group.id[row] > smallest[leaf]
    return row[again], (group.first[row] + turn)[again]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: n_words, n_removed and ``kept``, the words that stay, joined by one space (as bytes)."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = remove_repeats(rows, repeated_windows, by_word=True, width=WINDOW, prefix=PREFIX, within=False)
    return found.select(F.col("id").alias(id_column), F.col("n_units").alias("n_words"), "n_removed", "kept")
