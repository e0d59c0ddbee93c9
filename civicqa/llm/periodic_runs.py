"""Periodic runs of words, such as a line or phrase repeated over and over, and texts without the repeats.

Periods are handled by octaves: 1, 2 to 3, 4 to 7 and so on.  A run whose period
lies in an octave holds a window that comes back at a distance within the octave.
Texts are cut into overlapping tiles for each octave in which that happens; the
others are done.  Tiles are solved independently in any task: boundaries lie one
octave apart, so that each run crosses one, and how far the words match to the right
and to the left of a boundary (its Z-function at each shift) gives the run.
Pieces of a run from neighbouring tiles overlap by three periods and are stitched
together by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicqa.llm.text_arrays import RangeHash, chunks, find_words, hash_bytes, mix
from civicqa.session import checkpoint_dir

#: The fewest words and periods of a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: The fewest words of a tile, unless its text is shorter.
TILE = 4_096

_TILES = "array<struct<octave:int,start:int,words:array<int>>>"
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _tile(octave: int) -> tuple[int, int]:
    """Length and overlap of the tiles of an octave: any run's end part of three periods fits in the overlap."""
    overlap = max(LEAST_WORDS, LEAST_PERIODS * 2 * octave)
    return max(TILE, 4 * overlap), overlap


@lru_cache(maxsize=32)
def _smallest_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number below ``limit``."""
    factor = np.arange(limit)
    for p in range(2, int(limit**0.5) + 1):
        if factor[p] == p:
            multiples = factor[p * p::p]
            multiples[multiples == np.arange(p * p, limit, p)] = p
    return factor


def _returning(hashes: RangeHash, total: int, octave: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(boundary, period, window length) wherever a boundary's window comes back one period of the octave later.

    A period that only repeats a shorter one is left out.
    """
    width = max(octave, LEAST_WORDS + 1 - 3 * octave)
    later = np.arange(octave, total - width + 1)
    boundary = octave * (later // octave - 1)
    same = hashes(later, later + width) == hashes(boundary, boundary + width)
    boundary, period = boundary[same], (later - boundary)[same]
    rest, factors = period.copy(), _smallest_factors(2 * octave)
    own = np.ones(len(period), bool)
    while (open_ := np.flatnonzero(rest > 1)).size:
        prime = factors[rest[open_]]
        b, q, shorter = boundary[open_], period[open_], period[open_] // prime
        own[open_] &= hashes(b, b + q - shorter) != hashes(b + shorter, b + q)
        rest[open_] //= prime
        rest[~own] = 1
    return boundary[own], period[own], width


def runs_in_tile(words: np.ndarray, octave: int) -> np.ndarray:
    """Rows (start, end, period) of the stretches in ``words`` that are long enough, with their smallest period in the octave."""
    boundary, period, _ = _returning(RangeHash(mix(words.astype(np.uint64) + np.uint64(1))), len(words), octave)
    found = [np.zeros((0, 3), np.int64)]
    for q in np.unique(period).tolist():
        at = boundary[period == q]
        differ = np.concatenate([[-1], np.flatnonzero(words[:-q] != words[q:]), [len(words) - q]])
        right = np.searchsorted(differ, at)  # the first place from the boundary on where words a period apart differ
        stretch = np.unique(np.column_stack([differ[right - 1] + 1, differ[right] + q]), axis=0)
        long = stretch[:, 1] - stretch[:, 0] >= max(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.column_stack([stretch[long], np.full(np.count_nonzero(long), q)]))
    return np.concatenate(found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the tiles that may hold a run; null if there are none."""
    for chunk in chunks(batches):
        words = find_words(chunk)
        values = hash_bytes(chunk.data)(words.start, words.end)
        hashes, row, counts = RangeHash(values), words.rows(), words.counts()
        tiles: list[set] = [set() for _ in range(len(chunk))]
        octave = 1
        while counts.max() >= max(LEAST_WORDS, LEAST_PERIODS * octave):
            first, period, width = _returning(hashes, len(words), octave)
            last = first + period + width
            inside = row[first] == row[last - 1]
            first, last = first[inside], last[inside]
            length, overlap = _tile(octave)
            text = row[first]
            turn = (first - words.offsets[text]) // (length - overlap)
            before = (turn > 0) & (last - words.offsets[text] <= (turn - 1) * (length - overlap) + length)
            for i, t in {*zip(text.tolist(), turn.tolist(), strict=True), *zip(text[before].tolist(), (turn[before] - 1).tolist(), strict=True)}:
                tiles[i].add((octave, t * (length - overlap), length))
            octave *= 2
        cut = []
        for i, own in enumerate(tiles):
            a, z = words.offsets[i:i + 2]
            cut.append([{"octave": octave, "start": start, "words": np.unique(values[a + start:min(z, a + start + length)], return_inverse=True)[1].astype(np.int32)}
                        for octave, start, length in sorted(own)] or None)
        tile = pa.struct([("octave", pa.int32()), ("start", pa.int32()), ("words", pa.list_(pa.int32()))])
        yield pa.RecordBatch.from_arrays([*chunk.rows.columns, pa.array(counts), pa.array(cut, pa.list_(tile))], ["id", "text", "n_words", "tiles"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, octave, first = (batch.column(i).to_numpy() for i in range(3))
        found = [runs_in_tile(batch.column(3)[i].values.to_numpy(), int(octave[i])) + [first[i], first[i], 0] for i in range(batch.num_rows)]
        if found:
            runs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(row, [len(x) for x in found])), *map(pa.array, runs.T)], ["row", "start", "end", "period"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words that stay: of each run only its first period does."""
    for chunk in chunks(batches):
        kept = []
        for i, runs in enumerate(chunk.rows.column(3).to_pylist()):
            words = chunk.text(i).split()
            if runs:
                stays = np.ones(len(words), bool)
                for run in runs:
                    stays[run["start"] + run["period"]:run["start"] + run["length"]] = False
                words = [words[k] for k in np.flatnonzero(stays).tolist()]
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([*(chunk.rows.column(i) for i in (0, 2, 3)), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["id", "n_words", "runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, n_words, ``runs`` and ``collapsed``, the text without the repeats within runs.

    Words are separated by ASCII white space and numbered from 0.  A run is a longest stretch of
    words with a smallest period q, of at least 24 words and three periods; ``runs``
    has (start, length, period) of each, by start and period.  ``collapsed`` joins by
    one space the words that no run contains after its first period.

    A null text is empty and has no runs.  Every row is handled by itself, so ids may be
    null or repeat.  Other columns are ignored.  An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.mapInArrow(_cut, f"id {kind}, text string, n_words bigint, tiles {_TILES}")
    periodic = cut.where("tiles IS NOT NULL").withColumn("row", F.monotonically_increasing_id()).checkpoint()

    tiles = periodic.select("row", F.explode("tiles").alias("tile")).select("row", "tile.*").repartition("row", "octave", "start")
    pieces = tiles.mapInArrow(_solve, "row bigint, start bigint, end bigint, period bigint")
    along = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    runs = (pieces.withColumn("opens", opens).withColumn("run", F.sum("opens").over(along))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))).alias("runs")))

    none = F.array().cast(_RUNS)
    plain = cut.where("tiles IS NULL").select("id", "text", "n_words", none.alias("runs"))
    solved = periodic.join(runs, "row", "left").select("id", "text", "n_words", F.coalesce("runs", none).alias("runs"))
    return (plain.unionByName(solved).mapInArrow(_collapse, f"id {kind}, n_words bigint, runs {_RUNS}, collapsed string")
            .withColumnRenamed("id", id_column))


def digest_runs(found: DataFrame) -> DataFrame:
    """Replace runs and text by their number, digests and the run with most periods.

    The latter is compared exactly; of equal ones the first and then the shortest period counts.  ``exponent_milli`` is its
    number of periods in thousandths, rounded down.
    """
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumn("top", top)
    return best.select(
        *(c for c in found.columns if c not in ("runs", "collapsed")), F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
