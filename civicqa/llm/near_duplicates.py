"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

A document is the set of its distinct five-word shingles.  Its sketch has the
smallest value of each of 240 hash functions.  Five minima together make a band
key, and documents that share one of 48 keys are candidates: a pair at the
threshold is missed about twice in a million.  Of the minima only the two lowest
bits stay.  Packed into words, they give an estimate of similarity from counted
bits, corrected for the quarter that agrees by chance, which drops candidates
far below the threshold.  The rest are confirmed on their full sets.

Groups of copies never become all their pairs:

- documents with equal sets are one class, represented by the smallest id;
- in a first turn every class is compared with one partner: of the smallest
  classes under its keys, the one it meets most often; large groups of near
  copies join up there;
- in a second turn only classes that are still in different components are
  compared, so what is left is what the links of the first turn did not settle.
  Around a large component lie texts a little too far from it, each near all of
  its members.  They are told apart by how they differ from one member, the pivot:
  sets that differ from it by many shingles can only be similar where they share
  many of these differences, and small bitmaps of them bound how many that can be.

A document without words has an empty set and is linked with nothing.  Null ids
are never linked either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.operators.components import connected_components
from civicqa.llm.text_arrays import RangeHash, chunks, find_words, hash_bytes, lower_ascii, mix
from civicqa.session import checkpoint_dir

SHINGLE = 5
BANDS, ROWS = 48, 5
SIMILAR_PERCENT = 75

#: Candidates estimated below this are dropped: five standard deviations under the threshold.
LEAST_ESTIMATE = 0.57

#: Bits that mark a set's differences from its pivot; with longer texts they fill up and rule out less.
DIFFERENCE_BITS = 1024

#: Up to this many document ids (16 MB) are broadcast to pick documents; more are joined by shuffle.
BROADCAST_IDS = 1_000_000

#: Sets on each side of a tile in which pairs are confirmed.
TILE_SETS = 2_000

_CHUNK_BYTES, _CHUNK_ROWS = 1 << 20, 4096
_ROW_BITS = np.uint64(52)
_LOW = np.uint64((1 << 52) - 1)
_rng = np.random.default_rng(20240501)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def _shingle_sets(chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, as 52-bit values end to end, and where each text's begin."""
    chunk.data = lower_ascii(chunk.data)
    words = find_words(chunk)
    counts, first = words.counts(), words.offsets[:-1]
    hashes = RangeHash(hash_bytes(chunk.data)(words.start, words.end))
    n = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(n)), n)
    start = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(len(row))
    values = hashes(start, start + np.minimum(counts, SHINGLE)[row])
    keyed = np.sort(row.astype(np.uint64) << _ROW_BITS | values & _LOW)
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]]
    # The limit after a full chunk's last row would not fit the bits left for row numbers.
    return keyed & _LOW, np.append(np.searchsorted(keyed, np.arange(len(n), dtype=np.uint64) << _ROW_BITS), len(keyed))


def _mix32(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint32(16)) * np.uint32(0x7FEB352D)
    x = (x ^ x >> np.uint32(15)) * np.uint32(0x846CA68B)
    return x ^ x >> np.uint32(16)


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each (non-empty) set."""
    small = mix(values).astype(np.uint32)
    return np.stack([np.minimum.reduceat((small ^ mask) * factor, starts)
                     for factor, mask in zip(_FACTORS, _MASKS, strict=True)], axis=1)


def _packed_bits(minima: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum: four words of lowest bits, then four of the next."""
    mixed = _mix32(minima)
    planes = [np.packbits((mixed >> np.uint32(b) & np.uint32(1)).astype(bool), axis=1) for b in (0, 1)]
    return np.concatenate([np.pad(p, ((0, 0), (0, 32 - p.shape[1]))) for p in planes], axis=1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of (id, text): the set's size, a digest of the set, band keys and packed bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=_CHUNK_BYTES, rows=_CHUNK_ROWS):
            values, offsets = _shingle_sets(chunk)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            digest = np.zeros((len(sizes), 2), np.uint64)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            bits = np.zeros((len(sizes), 8), np.int64)
            if len(full):
                starts = offsets[full]
                digest[full, 0] = np.add.reduceat(mix(values), starts)
                digest[full, 1] = np.add.reduceat(mix(~values), starts)
                minima = _minima(values, starts)
                key = np.full((len(full), BANDS), 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
                for r in range(ROWS):
                    key = mix(key ^ minima[:, r::ROWS].astype(np.uint64))
                bands[full], bits[full] = key, _packed_bits(minima)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), pa.array(sizes), pa.array(digest[:, 0].view(np.int64)), pa.array(digest[:, 1].view(np.int64)),
                 _lists(bands.view(np.int64)), _lists(bits)], ["id", "n", "d0", "d1", "bands", "bits"])

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, d0 bigint, d1 bigint, "
                                   "bands array<bigint>, bits array<bigint>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed bits: a quarter of unequal minima agree in two bits by chance."""
    differ = sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))).bitwiseOR(
        F.get(a, F.lit(i + 4)).bitwiseXOR(F.get(b, F.lit(i + 4))))) for i in range(4)), F.lit(0))
    return 1 - differ / F.lit(BANDS * ROWS) / 0.75


def _picked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of some distinct ids."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _on_full_sets(pairs: DataFrame, docs: DataFrame, answer: Callable[[pa.Table, dict], pa.Table], more: str = "") -> DataFrame:
    """The rows that ``answer`` gives for the pairs (u, v) and their documents' full sets by id; ``more`` names its further columns."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=_CHUNK_BYTES, rows=_CHUNK_ROWS):
            values, offsets = _shingle_sets(chunk)
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.astype(np.int64))], ["id", "shingles"])

    def of_tile(asked: pa.Table, lying: pa.Table) -> pa.Table:
        return answer(asked.select(["u", "v"]), dict(zip(
            lying["id"].to_pylist(), (x.values.to_numpy().view(np.uint64) for x in lying["shingles"]), strict=True)))

    kind = docs.schema["id"].dataType.simpleString()
    ids = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct().checkpoint()
    sets = _picked(docs, ids).mapInArrow(full_sets, f"id {kind}, shingles array<bigint>").checkpoint()
    # Pairs meet in tiles, so a set is sent once per tile and not once per pair.
    tiles = ids.count() // TILE_SETS + 1
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(tiles))
    tiled = pairs.select("u", "v", slot("u").alias("i"), slot("v").alias("j"))
    wanted = tiled.select(F.col("i").alias("p"), F.col("j").alias("q"), F.explode(F.array("u", "v")).alias("id")).distinct().join(sets, "id")
    return tiled.groupBy("i", "j").cogroup(wanted.groupBy("p", "q")).applyInArrow(of_tile, f"u {kind}, v {kind}{more}")


def _each_pair(asked: pa.Table, sets: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both sets of each pair in one sorted array, and where a value is followed by its like."""
    for u, v in zip(asked["u"].to_pylist(), asked["v"].to_pylist(), strict=True):
        both = np.sort(np.concatenate([sets[u], sets[v]]))
        yield both, both[1:] == both[:-1]


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (u, v) whose full sets are similar enough."""

    def compare(asked: pa.Table, sets: dict) -> pa.Table:
        keep = []
        for both, twice in _each_pair(asked, sets):
            shared = np.count_nonzero(twice)
            keep.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
        return asked.filter(pa.array(keep, pa.bool_()))

    return _on_full_sets(pairs, docs, compare)


def differences(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Per pair (u, v) of documents: how u differs from its pivot v, in the shingles that one of both lacks.

    ``marks`` has a bit for each, ``crowded`` counts those whose bit another one had already set, and ``excess`` is
    their number less the share of u's shingles that two similar sets may be apart, times 100 + SIMILAR_PERCENT.
    """

    def mark(asked: pa.Table, sets: dict) -> pa.Table:
        found = [both[~(np.append(twice, False) | np.append(False, twice))] for both, twice in _each_pair(asked, sets)]
        apart = np.array([len(x) for x in found])
        marks = np.zeros((len(found), DIFFERENCE_BITS), bool)
        marks[np.repeat(np.arange(len(found)), apart), mix(np.concatenate(found)) % np.uint64(DIFFERENCE_BITS)] = True
        sizes = np.array([len(sets[u]) for u in asked["u"].to_pylist()])
        return (asked.append_column("marks", _lists(np.packbits(marks, axis=1).view(np.int64)))
                .append_column("crowded", pa.array(apart - marks.sum(axis=1)))
                .append_column("excess", pa.array(apart * (100 + SIMILAR_PERCENT) - sizes * (100 - SIMILAR_PERCENT))))

    return _on_full_sets(pairs, docs, mark, ", marks array<bigint>, crowded bigint, excess bigint")


def _too_far_apart(a: str, b: str) -> Column:
    """True where two sets' differences from the same pivot prove that they are not similar enough.

    Sets are apart by both differences less twice what these share.  They share at most the bits that both
    have set, and the crowded ones of either.
    """
    shared = sum((F.bit_count(F.get(f"{a}.marks", F.lit(i)).bitwiseAND(F.get(f"{b}.marks", F.lit(i)))) for i in range(DIFFERENCE_BITS // 64)),
                 F.least(f"{a}.crowded", f"{b}.crowded"))
    return F.coalesce((F.col(f"{a}.pivot") == F.col(f"{b}.pivot"))
                      & (F.col(f"{a}.excess") + F.col(f"{b}.excess") > 2 * (100 + SIMILAR_PERCENT) * shared), F.lit(False))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: n_shingles, component_id (the smallest id reachable over links, its own included) and kept.

    ``kept`` marks the one document of each component that has this smallest id.  Ids should be unique.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    every = sketches(docs).checkpoint()
    linkable = every.where("n > 0 and id is not null")
    classes = linkable.groupBy("n", "d0", "d1").agg(
        F.min("id").alias("class"), F.first("bands").alias("bands"), F.first("bits").alias("bits")).checkpoint()
    bits = classes.select("class", "bits")
    members = classes.select("class", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("class").alias("least"), F.count("*").alias("size")).where("size > 1")
    met = members.join(shared, "band").select("band", "class", "least").checkpoint()  # keys that two classes share

    pairs = met.where("class <> least").groupBy("class", "least").count()
    first = pairs.groupBy(F.col("class").alias("u")).agg(F.max_by("least", F.struct("count", "least")).alias("v"))
    similar = estimated_similarity(F.col("a"), F.col("b")) >= LEAST_ESTIMATE
    first = (first.join(bits.withColumnsRenamed({"class": "u", "bits": "a"}), "u")
             .join(bits.withColumnsRenamed({"class": "v", "bits": "b"}), "v").where(similar).select("u", "v"))
    links = confirmed(first.checkpoint(), docs).checkpoint()
    joined = connected_components(links)

    # Keys under which several components still meet: all but each key's commonest component look for partners.
    labelled = (met.join(joined.withColumnRenamed("id", "class"), "class", "left")
                .select("band", "class", F.coalesce("component_id", "class").alias("component")))
    mixed = (labelled.groupBy("band", "component").count().groupBy("band")
             .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("held"),
                  F.count("*").alias("parts")).where("parts > 1"))
    apart = labelled.join(mixed.select("band", "main", "held"), "band").checkpoint()
    # A class's pivot is the smallest member of the largest component it meets.
    pivots = (apart.groupBy(F.col("class").alias("u")).agg(F.max_by("main", F.struct("held", "main")).alias("v")).where("u <> v")
              .join(bits.withColumnsRenamed({"class": "u", "bits": "a"}), "u")
              .join(bits.withColumnsRenamed({"class": "v", "bits": "b"}), "v").where(similar).select("u", "v"))
    from_pivot = differences(pivots.checkpoint(), docs).select(
        F.col("u").alias("class"), F.struct(F.col("v").alias("pivot"), "marks", "crowded", "excess").alias("differs"))
    apart = apart.join(bits.join(from_pivot, "class", "left"), "class")
    seekers = apart.where("component <> main").select(
        "band", F.col("class").alias("u"), F.col("component").alias("cu"), F.col("bits").alias("a"), F.col("differs").alias("du"))
    others = apart.select("band", F.col("class").alias("v"), F.col("component").alias("cv"), "main", F.col("bits").alias("b"),
                          F.col("differs").alias("dv"))
    unsettled = (F.col("cu") != F.col("cv")) & ((F.col("cv") == F.col("main")) | (F.col("u") > F.col("v")))
    close = unsettled & similar & ~_too_far_apart("du", "dv")
    second = seekers.join(others, (seekers["band"] == others["band"]) & close).select("u", "v").distinct()
    more = confirmed(second.checkpoint(), docs)
    components = connected_components(links.unionByName(more))

    of_class = (classes.select("n", "d0", "d1", "class").join(components.withColumnRenamed("id", "class"), "class", "left")
                .select("n", "d0", "d1", F.coalesce("component_id", "class").alias("component_id")))
    found = every.drop("bands", "bits").join(of_class, ["n", "d0", "d1"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that copy a kept one; columns stay as they are."""
    copies = near_duplicate_groups(docs, id_column, text_column).where("not kept").select(F.col(id_column).alias("_copy"))
    return docs.join(copies, docs[id_column] == copies["_copy"], "left_anti")
