"""Benchmark items that leaked into documents, also with other names and numbers.

Texts are reduced to templates: a number, a capitalised name inside a sentence
and a unit after a number each become a placeholder of their type, however many
words a number or name has; other words are lower-cased.  Windows of eight template words are looked up among those of
the benchmark.  Where a document holds enough of an item in one place, be it with
a few words more or less, the slots are compared: in a re-parameterised question each value of the item must stand
for one value in the document throughout.

A capitalised word that opens a sentence is read as a plain word and as a name, of
which any will do.  A window with fewer than four plain words says too little and is
left out, in items shorter than a window one with fewer than five if its first word
is read as a name.  An
item shorter than a window is looked up whole; one with fewer than five words
identifies nothing and is never found.  Null and empty texts hold no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicqa.llm.text_arrays import RangeHash, byte_table, chunks, find_words, hash_bytes, lower_latin
from civicqa.session import checkpoint_dir

WINDOW, SHORTEST, PLAIN_WORDS = 8, 5, 4

#: An occurrence counts with this share of the item's windows and of its slot values used consistently.
LEAST_COVERAGE, LEAST_CONSISTENCY = 0.5, 0.8

#: Up to this many benchmark windows (16 MB) are sent to every task to pick the matching ones there.
BROADCAST_WINDOWS = 2_000_000

UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g gram grams kg lb lbs pound pounds oz ounce ounces "
         "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
         "month months year years percent dollar dollars euro euros cent cents usd eur gbp mph kmh degrees celsius fahrenheit "
         "w kw kwh v volt volts amp amps hz khz mhz ghz kb mb gb tb").split()

_WORD = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_SENTENCE_END = ~byte_table(b".!?:\n|")
_text = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
_ends = np.append(np.flatnonzero(_text == 32), len(_text))
_UNIT_HASHES = np.sort(hash_bytes(_text)(np.append(0, _ends[:-1] + 1), _ends))
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _windows(batches: Iterator[pa.RecordBatch], lengths: list[int], whole: bool, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(id, window, place, slots, length) of the template windows; ``whole``: short texts give themselves as one window."""
    if wanted is not None:  # most windows fail this look at their lowest bits and need no search
        low_bits = np.uint64((1 << max(16, (16 * len(wanted)).bit_length())) - 1)
        sieve = np.zeros(int(low_bits) + 1, bool)
        sieve[wanted & low_bits] = True
    for chunk in chunks(batches):
        low = lower_latin(chunk.data)
        words = find_words(chunk, _WORD)
        if not len(words):
            continue
        values = hash_bytes(low)(words.start, words.end)
        row, first = words.rows(), chunk.data[words.start]
        ends = np.append(0, np.cumsum(_SENTENCE_END[chunk.data]))
        opens = np.append(True, (row[1:] != row[:-1]) | (ends[words.start[1:]] > ends[words.end[:-1]]))
        number = (first >= 48) & (first <= 57)
        second = np.append(chunk.data, 65)[words.start + 1]  # words in capitals throughout are no names
        capital = (first >= 65) & (first <= 90) & (words.end - words.start > 1) & ((second < 65) | (second > 90))
        unit = np.append(False, number[:-1]) & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, values), len(_UNIT_HASHES) - 1)] == values)
        spans = RangeHash(values)
        place = None
        # A capitalised word that opens a sentence may be a name or not, so windows over one are read both ways.
        for either in (False, True):
            kind = np.select([number, capital & (~opens | either), unit], [_NUMBER, _NAME, _UNIT], np.uint64(0))
            # '1,000', '3.5' and 'Tom Smith' are one value each: a run goes on where number follows number, or name name.
            goes_on = np.append(False, (row[1:] == row[:-1]) & (kind[1:] == kind[:-1])
                                & ((kind[1:] == _NUMBER) | (kind[1:] == _NAME) & ~opens[1:]))
            head = np.flatnonzero(~goes_on)
            if place is None:
                order = np.cumsum(~goes_on)
                place = order - order[words.offsets[row]]
            kind, text, offsets = kind[head], row[head], np.searchsorted(head, words.offsets)
            opening = (kind == _NAME) & opens[head]
            # A person is known by the first name, a number by all its digits; an opening word need not be a value.
            own = spans(head, np.where(kind == _NAME, head + 1, np.append(head[1:], len(words))))
            hashes = RangeHash(np.where(kind > 0, kind, values[head]))
            slots = np.append(np.where((kind > 0) & ~opening, own, np.uint64(0)).view(np.int64), np.zeros(WINDOW, np.int64))
            plain, openings = np.append(0, np.cumsum(kind == 0)), np.append(0, np.cumsum(opening))
            counts = np.diff(offsets)
            for length in lengths:
                start = np.arange(len(head) - length + 1)
                if either:
                    start = start[openings[start + length] > openings[start]]
                fits = start + length <= offsets[text[start] + 1]
                if whole and length < WINDOW:
                    fits &= counts[text[start]] == length
                least = SHORTEST if either and length < WINDOW else PLAIN_WORDS
                start = start[fits & (plain[start + length] - plain[start] >= least)]
                found = hashes(start, start + length) ^ np.uint64(length)
                if wanted is not None:
                    near = sieve[found & low_bits]
                    start, found = start[near], found[near]
                    at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                    start, found = start[wanted[at] == found], found[wanted[at] == found]
                if len(start):
                    values_of = slots[start[:, None] + np.arange(WINDOW)] * (np.arange(WINDOW) < length)
                    lists = pa.ListArray.from_arrays(np.arange(0, values_of.size + 1, WINDOW, dtype=np.int32), values_of.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [chunk.rows.column(0).take(pa.array(text[start])), pa.array(found.view(np.int64)),
                         pa.array(place[head[start]]), lists, pa.array(np.full(len(start), length, np.int32))],
                        ["id", "window", "place", "slots", "length"])


def _read_windows(texts: DataFrame, lengths: list[int], whole: bool, wanted: np.ndarray | None = None) -> DataFrame:
    return texts.where("id is not null").mapInArrow(
        lambda batches: _windows(batches, lengths, whole, wanted),
        f"id {texts.schema['id'].dataType.simpleString()}, window bigint, place bigint, slots array<bigint>, length int")


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, coverage, consistency) of every benchmark item found in a document; best occurrence."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col("item_id").alias("id"), "text")
    lengths = list(range(SHORTEST, WINDOW + 1))
    known = _read_windows(items, lengths, True).withColumnsRenamed({"id": "item_id", "place": "item_place", "slots": "item_slots"}).checkpoint()
    few = known.count() <= BROADCAST_WINDOWS
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())  # those that the benchmark has
    wanted = np.unique(known.select("window").toPandas()["window"].to_numpy(np.int64).view(np.uint64)) if few else None
    # An insertion moves what follows it; up to half the item's length all parts still count as one occurrence.
    sizes = known.groupBy("item_id").agg(F.count_distinct("item_place").alias("windows"), F.expr(
        f"(max(item_place) - min(item_place) + {WINDOW}) div 2").alias("reach"))
    known = known.join(sizes, "item_id")
    met = _read_windows(rows, lengths, False, wanted).join(F.broadcast(known) if few else known, ["window", "length"])

    shift = F.col("place") - F.col("item_place")
    met = (met.groupBy("id", "item_id", "windows", "reach", shift.alias("shift"), "item_place")
           .agg(F.max(F.struct("item_slots", "slots")).alias("both"))
           .withColumn("held", F.count("*").over(Window.partitionBy("id", "item_id", "shift"))))
    # Each shift is judged alone and together with its neighbours, in overlapping ranges of shifts.
    part = F.floor(F.col("shift") / F.col("reach"))
    stretches = F.array(*[F.struct(F.lit(joint).alias("joint"), at.alias("at")) for joint, at in
                          ((False, F.col("shift")), (True, part), (True, part + 1))])
    group = ["id", "item_id", "stretch"]
    met = (met.withColumn("stretch", F.explode(stretches)).groupBy(*group, "windows", "item_place")
           .agg(F.max_by("both", F.struct("held", "shift")).alias("both")).checkpoint())
    covered = met.groupBy(*group).agg((F.count("*") / F.first("windows")).alias("coverage"))
    pairs = (met.select(*group, F.explode(F.arrays_zip("both.item_slots", "both.slots")).alias("pair"))
             .where("pair.item_slots <> 0").select(*group, "pair.*"))
    kept = (pairs.groupBy(*group, "item_slots").agg((F.min("slots") == F.max("slots")).cast("double").alias("same"))
            .groupBy(*group).agg(F.avg("same").alias("consistency")))
    best = F.max(F.struct("coverage", "consistency")).alias("best")
    return (covered.where(F.col("coverage") >= LEAST_COVERAGE).join(kept, group, "left").fillna(1.0, ["consistency"])
            .where(F.col("consistency") >= LEAST_CONSISTENCY).groupBy("id", "item_id").agg(best)
            .select(F.col("id").alias(id_column), "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are."""
    leaked = leaked_items(docs, benchmark, id_column, text_column).select(F.col(id_column).alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_column] == leaked["_leaked"], "left_anti")
