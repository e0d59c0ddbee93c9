"""Passages of a fixed length that repeat across a corpus, found through anchors.

A text is a sequence of units: bytes or words.  Every window of ``width`` units
picks an anchor in itself: the run of ``prefix`` units whose hash is smallest.
Equal windows pick equal anchors, and neighbouring windows mostly share theirs, so
one row per anchor stands for a stretch of windows, and a few hundredths of all
positions are shuffled instead of all.

Stretches with equal contents are settled by their hashes: all but the first repeat.
A task settles what it sees twice by itself, so a passage that many documents
share sends one row per chunk, not one per document.  Only where an anchor occurs
in different contents are the stretches themselves gathered, grouped by anchor, and
compared by ``resolve``, which differs between callers.  An anchor with very many
contents is lengthened to whole windows, which splits its group.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.llm.text_arrays import Chunk, RangeHash, Words, chunks, find_words, hash_bytes, mix, sliding_argmin
from civicqa.session import checkpoint_dir

#: Contents under one anchor beyond which it is lengthened to whole windows.
CROWD = 5_000

#: Rows of complete groups that a task compares at a time (more where one group has more).
GROUP_ROWS = 8_000

#: Up to this many document ids (16 MB) are broadcast to pick documents; more are joined by shuffle.
BROADCAST_IDS = 1_000_000

#: Settled stretches travel with a key of their own document, so they spread evenly.
_ANCHOR = "key bigint, content bigint, id bigint, first int, n int, anchor int, settled boolean"
_STRETCH = "key bigint, id bigint, first int, n int, anchor int, data binary"


@dataclass
class Stretches:
    """Stretches of complete groups: window starts ``first`` to ``first + n - 1`` of document ``id``, with their bytes."""

    key: np.ndarray
    id: np.ndarray
    first: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    chunk: Chunk


def _sequence(chunk: Chunk, by_word: bool) -> tuple[RangeHash, np.ndarray, Words | None]:
    """Hashes over the units of a chunk, and where each text's units begin."""
    hashes = hash_bytes(chunk.data)
    if not by_word:
        return hashes, chunk.offsets, None
    words = find_words(chunk)
    return RangeHash(hashes(words.start, words.end)), words.offsets, words


def _anchors(chunk: Chunk, by_word: bool, width: int, prefix: int, within: bool) -> Iterator[pa.RecordBatch]:
    hashes, limits, _ = _sequence(chunk, by_word)
    total = int(limits[-1])
    if total < width:
        return
    runs = np.arange(total - prefix + 1)
    values = hashes(runs, runs + prefix)
    anchor = sliding_argmin(values, width - prefix + 1)
    row = np.repeat(np.arange(len(chunk)), np.diff(limits))[:len(anchor)]
    ids = chunk.rows.column(0)
    known = np.asarray(ids.is_valid())
    start = np.flatnonzero((np.arange(len(anchor)) + width <= limits[row + 1]) & known[row])
    if not len(start):
        return
    anchor, row = anchor[start], row[start]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    anchor, row = anchor[new], row[new]
    key, content = values[anchor], hashes(first, last + width) ^ mix((anchor - first).astype(np.uint64))
    own = ids.fill_null(0).to_numpy(zero_copy_only=False)[row]
    order = np.lexsort((first, own, content, key))
    key, content, own, first, last, anchor, row = (x[order] for x in (key, content, own, first, last, anchor, row))
    settled = _repeats(key, content, own, within)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.where(settled, mix(own.astype(np.uint64)), key).view(np.int64)), pa.array(np.where(settled, np.uint64(0), content).view(np.int64)),
         pa.array(own), pa.array((first - limits[row]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
         pa.array((anchor - first).astype(np.int32)), pa.array(settled)], ["key", "content", "id", "first", "n", "anchor", "settled"])


def _repeats(key: np.ndarray, content: np.ndarray, ids: np.ndarray, within: bool) -> np.ndarray:
    """Rows, sorted by key, content, id and place, whose content starts earlier (``within``: also in their own document)."""
    new = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))
    origin = np.flatnonzero(new)[np.cumsum(new) - 1]
    return origin != np.arange(len(key)) if within else ids > ids[origin]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows as tables in which every key of the first column is complete."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= GROUP_ROWS:
            table = pa.Table.from_batches(held)
            keys = table.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def _settle(batches: Iterator[pa.RecordBatch], within: bool) -> Iterator[pa.RecordBatch]:
    """Mark stretches whose content starts earlier; keep others only where their anchor has several contents."""
    for table in whole_groups(batches):
        key, content, ids, first, n, anchor, settled = (c.to_numpy() for c in table.columns)
        settled = settled | _repeats(key, content, ids, within)
        new = np.append(True, key[1:] != key[:-1])
        group, begins = np.cumsum(new) - 1, np.flatnonzero(new)
        contents = np.add.reduceat(np.append(True, (content[1:] != content[:-1]) | new[1:]).astype(np.int64), begins)[group]
        keep = settled | (contents > 1)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, ids, first, n, anchor, settled, contents > CROWD)],
                                         ["key", "id", "first", "n", "anchor", "settled", "crowded"])


def _stored(df: DataFrame) -> DataFrame:
    """Write a table next to the session's checkpoints and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/repeats-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _gather(batches: Iterator[pa.RecordBatch], by_word: bool, width: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that each document is asked for; crowded ones window by window."""
    for chunk in chunks(batches):
        hashes, limits, words = _sequence(chunk, by_word)
        asked = chunk.rows.column(2)
        row = np.repeat(np.arange(len(chunk)), asked.value_lengths().to_numpy())
        key, first, n, anchor, crowded = (c.to_numpy(zero_copy_only=False) for c in asked.flatten().flatten())
        times = np.where(crowded, n, 1)
        turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, key, first, n, anchor, crowded = (np.repeat(x, times) for x in (row, key, first, n, anchor, crowded))
        first, n, anchor = first + turn, np.where(crowded, 1, n), anchor - turn
        a = limits[row] + first
        key = np.where(crowded, hashes(a, a + width).view(np.int64), key)
        z = a + n + width - 1
        if words:
            a, z = words.start[a], words.end[z - 1]
        data = [chunk.data[i:j].tobytes() for i, j in zip(a.tolist(), z.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), chunk.rows.column(0).take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)),
             pa.array(anchor.astype(np.int32)), pa.array(data, pa.binary())], ["key", "id", "first", "n", "anchor", "data"])


def _runs(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive window starts begin and end in sorted (row, start)."""
    new = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[:len(row)]
    begins = np.flatnonzero(new)
    return begins, np.append(begins[1:], len(row))[:len(begins)] - 1


def _compare(batches: Iterator[pa.RecordBatch], resolve: Callable) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches):
        table = table.combine_chunks()
        chunk = next(chunks(iter(table.select(["data"]).to_batches()), "data", 1 << 62, 1 << 40))
        columns = [table[c].to_numpy() for c in ("key", "id", "first", "n", "anchor")]
        row, start = resolve(Stretches(*columns, chunk))
        order = np.lexsort((start, row))
        row, start = row[order], start[order]
        a, z = _runs(row, start)
        yield pa.RecordBatch.from_arrays([pa.array(columns[1][row[a]]), pa.array(start[a].astype(np.int32)),
                                          pa.array((z - a + 1).astype(np.int32))], ["id", "first", "n"])


def _kept(batches: Iterator[pa.RecordBatch], by_word: bool, width: int) -> Iterator[pa.RecordBatch]:
    """Drop the units that removed windows cover; words are joined by one space."""
    for chunk in chunks(batches):
        _, limits, words = _sequence(chunk, by_word)
        ranges = chunk.rows.column(2)
        row = np.repeat(np.arange(len(chunk)), ranges.value_lengths().fill_null(0).to_numpy())
        first, n = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in ranges.flatten().flatten())
        total = int(limits[-1])
        change = np.zeros(total + 1, np.int64)
        np.add.at(change, limits[row] + first, 1)
        np.add.at(change, limits[row] + first + n + width - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        before = np.append(0, np.cumsum(gone))
        opens = gone.copy()
        inner = limits[(limits > 0) & (limits < total)]
        opens[1:] &= ~gone[:-1]
        opens[inner] = gone[inner]
        spans = np.append(0, np.cumsum(opens))
        kept = []
        for i in range(len(chunk)):
            a, z = limits[i], limits[i + 1]
            if words is None:
                kept.append(chunk.data[a:z][~gone[a:z]].tobytes())
            else:
                stay = np.flatnonzero(~gone[a:z])
                text, base = chunk.text(i).split(), a
                kept.append(b" ".join(text if len(stay) == z - base else [text[k] for k in stay.tolist()]))
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column(0), pa.array(np.diff(limits)), pa.array(np.diff(before[limits])), pa.array(np.diff(spans[limits])),
             pa.array(kept, pa.binary())], ["id", "n_units", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, resolve: Callable[[Stretches], tuple[np.ndarray, np.ndarray]], *, by_word: bool, width: int,
                   prefix: int, within: bool) -> DataFrame:
    """Per row of (id, text): n_units, n_removed, n_spans and the ``kept`` bytes.

    A unit goes if a window that covers it repeats one of a smaller id or, with ``within``, an earlier one of its own text.
    Ids are integers and should be unique; texts with a null id are kept whole and compared with nothing.
    """
    anchors = docs.mapInArrow(lambda b: (r for c in chunks(b) for r in _anchors(c, by_word, width, prefix, within)), _ANCHOR)
    met = _stored(anchors.repartition("key").sortWithinPartitions("key", "content", "id", "first").mapInArrow(
        lambda b: _settle(b, within), "key bigint, id bigint, first int, n int, anchor int, settled boolean, crowded boolean"))

    def having(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", how)

    open_ = met.where("not settled").groupBy("id").agg(F.collect_list(F.struct("key", "first", "n", "anchor", "crowded")).alias("asked"))
    asked_ids = _stored(met.where("not settled").select("id").distinct())
    data = having(asked_ids, "left_semi").join(open_, "id").select("id", "text", "asked").mapInArrow(
        lambda b: _gather(b, by_word, width), _STRETCH)
    compared = data.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _compare(b, resolve), "id bigint, first int, n int")
    removed = _stored(met.where("settled").select("id", "first", "n").unionByName(compared))

    ranges = removed.groupBy("id").agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
    ids = _stored(removed.select("id").distinct())
    touched = having(ids, "left_semi").join(ranges, "id").select("id", "text", "ranges")
    whole = having(ids, "left_anti").select("id", "text", F.array().cast("array<struct<first:int,n:int>>").alias("ranges"))
    return touched.unionByName(whole).mapInArrow(
        lambda b: _kept(b, by_word, width), "id bigint, n_units bigint, n_removed bigint, n_spans bigint, kept binary")
