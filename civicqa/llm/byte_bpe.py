"""Byte-level BPE: texts to token ids by ranked merges, and back.

A text is split into words by the vocabulary's pattern.  Each distinct word
starts as its bytes, and the adjacent pair whose joined bytes rank lowest is
merged until no pair is in the vocabulary.  A task merges each distinct word
once and looks up repeats, so the cost follows the vocabulary of the texts
rather than their length.

Token ids travel as binary: unsigned 32-bit little-endian integers, the form in
which training jobs store them.  A null text encodes to no tokens.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: How the vocabularies split text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same words, found by the faster standard module, in texts of ASCII and Latin letters only.
LATIN_SPLIT = r""" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"""
BEYOND_LATIN = r"[^\t\n\r -~\u00c0-\u024f]"

#: Distinct words a task remembers (about 60 MB); beyond it the memory starts afresh.
REMEMBERED = 250_000

#: Longer words merge one by one, with a heap.
SHORT = 100

#: Characters whose words a task holds at a time.
SLICE = 1 << 18

NO_PAIR = 1 << 40


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file by id: each line holds a base64 piece and its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    pieces = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for piece, rank in pairs:
        pieces[int(rank)] = base64.b64decode(piece)
    return pieces


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the lowest-ranked adjacent pair merges first, the leftmost of equals.

    A heap of pairs over a linked list of parts keeps long words at n log n.
    """
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))        # part i is word[i:ends[i]]
    before = list(range(-1, len(word) - 1))
    pairs = []

    def offer(i: int) -> None:
        j = ends[i]
        if j < len(word) and (rank := ranks.get(word[i:ends[j]])) is not None:
            heapq.heappush(pairs, (rank, i, j, ends[j]))

    for i in range(len(word)):
        offer(i)
    while pairs:
        _, i, j, end = heapq.heappop(pairs)
        if ends[i] != j or ends[j] != end:
            continue  # one of its parts has merged meanwhile
        ends[i], ends[j] = end, -1
        if end < len(word):
            before[end] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    ids, i = [], 0
    while i < len(word):
        ids.append(ranks[word[i:ends[i]]])
        i = ends[i]
    return ids


class _Encoder(dict):
    """Packed ids by word, for the words seen lately."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.ranks = ranks = {p: i for i, p in enumerate(pieces) if p}
        self._words, self._latin, self._beyond = regex.compile(SPLIT), re.compile(LATIN_SPLIT), re.compile(BEYOND_LATIN)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((left << 32 | right, rank) for p, rank in ranks.items() for i in range(1, len(p))
                       if (left := ranks.get(p[:i])) is not None and (right := ranks.get(p[i:])) is not None)
        self._pairs, self._merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or NO_PAIR."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._merged[at], NO_PAIR)

    def _merge(self, words: list[str]) -> None:
        """Merge many short words side by side: each round joins the best pair of every word."""
        texts = [w.encode() for w in words]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ids = self._bytes[np.frombuffer(b"".join(texts), np.uint8)]
        word = np.repeat(np.arange(len(texts)), lengths)
        last = np.append(word[1:] != word[:-1], True)
        rank = np.where(last, NO_PAIR, self._rank(ids, np.append(ids[1:], 0)))
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(start, len(word)))
            best = np.minimum.reduceat(rank, start)
            if (done := best == NO_PAIR).any():
                for i, packed in zip(word[start[done]].tolist(), _packed(ids, start[done], size[done]), strict=True):
                    self[words[i]] = packed
                keep = np.repeat(~done, size)
                ids, word, last, rank = ids[keep], word[keep], last[keep], rank[keep]
                best, size = best[~done], size[~done]
            hit = np.flatnonzero(rank == np.repeat(best, size))
            hit = hit[np.append(True, word[hit[1:]] != word[hit[:-1]])[:len(hit)]]
            ids[hit], last[hit] = rank[hit], last[hit + 1]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            ids, word, last, rank = ids[keep], word[keep], last[keep], rank[keep]
            hit -= np.arange(len(hit))
            for i in (hit, hit[(hit > 0) & (word[hit - 1] == word[hit])] - 1):
                rank[i] = np.where(last[i], NO_PAIR, self._rank(ids[i], ids[np.minimum(i + 1, len(ids) - 1)]))

    def _learn(self, words: set[str]) -> None:
        if len(self) + len(words) > REMEMBERED:
            self.clear()
        short = []
        for w in words:
            if w in self:
                continue
            if (rank := self.ranks.get(w.encode())) is not None:
                self[w] = rank.to_bytes(4, "little")
            elif len(w) <= SHORT:
                short.append(w)
            else:
                self[w] = np.array(merge_word(w.encode(), self.ranks), "<u4").tobytes()
        if short:
            self._merge(short)

    def split(self, text: str) -> list[str]:
        return (self._words if self._beyond.search(text) else self._latin).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of some texts; their words are held in memory together."""
        split = list(map(self.split, texts))
        self._learn(set().union(*split))
        return [b"".join(map(self.__getitem__, words)) for words in split]


def _packed(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> list[bytes]:
    whole = ids.astype("<u4").tobytes()
    return [whole[4 * a:4 * (a + n)] for a, n in zip(start.tolist(), size.tolist(), strict=True)]


def _slices(texts: Iterator[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``SLICE`` characters together, or one longer text."""
    own, length = [], 0
    for text in texts:
        if own and length + len(text) > SLICE:
            yield own
            own, length = [], 0
        own.append(text)
        length += len(text)
    if own:
        yield own


_latest: list = [None, None]


def _encoder(pieces: list[bytes]) -> _Encoder:
    """The encoder of the vocabulary this worker process used last; it outlives the task."""
    if _latest[0] is not pieces:
        _latest[:] = pieces, _Encoder(pieces)
    return _latest[1]


class ByteBpe:
    """A vocabulary, sent once to every executor (its size is fixed, about a megabyte)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._pieces = spark.sparkContext.broadcast(read_ranks(path))

    def _added(self, rows: DataFrame, source: str, target: str, of_batch) -> DataFrame:
        place = rows.columns.index(source)
        kept = [i for i, name in enumerate(rows.columns) if name.lower() != target.lower()]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = pa.array(of_batch(batch.column(place)), pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), new], [*(batch.schema.names[i] for i in kept), target])

        return rows.mapInArrow(add, StructType([*(rows.schema[i] for i in kept), StructField(target, BinaryType())]))

    def encode(self, docs: DataFrame, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
        """The rows with the ids of their text added, in place of a column of that name in any letter case.

        A null text is empty.  Each row is handled by itself, so other columns may hold anything.
        """
        shared = self._pieces

        def ids(texts: pa.Array) -> list[bytes]:
            encode = _encoder(shared.value).encode
            return [ids for own in _slices(t.as_py() or "" for t in texts) for ids in encode(own)]

        return self._added(docs, text_column, ids_column, ids)

    def decode(self, rows: DataFrame, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
        """The rows with the bytes of their ids added: each id's piece, end to end.  A column of that name is replaced."""
        shared = self._pieces

        def joined(packed: pa.Array) -> list[bytes]:
            piece = shared.value.__getitem__
            return [b"".join(map(piece, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed]

        return self._added(rows, ids_column, bytes_column, joined)


def round_trip_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of the bytes they decode to."""
    encoded = bpe.encode(docs.select("doc_id", "text")).drop("text")
    return bpe.decode(encoded).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
