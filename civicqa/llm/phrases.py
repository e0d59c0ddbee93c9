"""Phrases whose words stand together more often than their parts would by chance, per language.

Every word opens a suffix of up to five words.  Suffixes are partitioned by prefix:
prefixes are grouped so that a group fits in memory, and a prefix that is too
frequent for one group is lengthened by the next word.  Each group builds its part
of the suffix tree by itself, cut off below five words, and reads a phrase's count
from the leaves under its node.  Nodes above a lengthened prefix are spread over
several groups, whose totals are added up.

A phrase is no more frequent than its words.  Suffixes therefore end before the
first word that is too rare, which a bitmap of fixed size tells: it may let a rare word pass, but
never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.llm.text_arrays import Chunk, byte_table, chunks, find_words, hash_bytes, lower_ascii, mix
from civicqa.session import checkpoint_dir

LONGEST = 5

#: Suffixes that a group should hold; groups are filled to at most twice as many.
GROUP = 1 << 20

#: Bits that tell frequent words.
SIEVE = 1 << 24

#: The most frequent words, which travel as numbers of 16 bits; the others travel as their codes.
COMMON = (1 << 16) - 2

CHUNK = 4 << 20

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD, _BREAK = byte_table(b" \t" + _BREAKS), ~byte_table(_BREAKS)


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes; start, end and code of each word, which depends on its text's language; whether the next word is in its piece."""
    low = lower_ascii(chunk.data)
    words = find_words(Chunk(chunk.rows, low, chunk.offsets), _WORD)
    row = words.rows()
    seed = chunk.rows.column(0).to_numpy().view(np.uint64)
    code = mix(hash_bytes(low)(words.start, words.end) ^ seed[row]) | np.uint64(1)
    breaks = np.append(0, np.cumsum(_BREAK[low], dtype=np.int32))
    joined = np.append((breaks[words.start[1:]] == breaks[words.end[:-1]]) & (row[1:] == row[:-1]), False)[:len(row)]
    return low, words.start, words.end, code, joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a chunk, per language; without a word, how many words there are."""
    for chunk in chunks(batches, size=CHUNK):
        low, start, end, code, _ = _words(chunk)
        row = np.searchsorted(chunk.offsets, start, "right") - 1
        own, first, n = np.unique(code, return_index=True, return_counts=True)
        texts = [low[a:z].tobytes() for a, z in zip(start[first].tolist(), end[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([chunk.rows.column(1).take(pa.array(row[first])), pa.array(texts, pa.binary()).cast(pa.string()),
                                          pa.array(own.view(np.int64)), pa.array(n)], ["lang", "word", "code", "n"])
        counts = np.bincount(row, minlength=len(chunk))
        yield pa.RecordBatch.from_arrays([chunk.rows.column(1), pa.nulls(len(chunk), pa.string()), pa.nulls(len(chunk), pa.int64()),
                                          pa.array(counts.astype(np.int64))], ["lang", "word", "code", "n"])


def _sieve(words: DataFrame) -> np.ndarray:
    """Packed bits that are set at the codes of ``words``; their number is fixed."""
    place = words.select((F.col("code").bitwiseAND(F.lit(SIEVE - 1)) + 1).alias("p"))
    bits = np.zeros(SIEVE // 8, np.uint8)
    for at, part in place.groupBy(F.bitmap_bucket_number("p")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p"))).collect():
        bits[(at - 1) * len(part):at * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _suffixes(batches: Iterator[pa.RecordBatch], sieve: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the words of each suffix with two frequent words or more, one row per word place, 0 past its end."""
    for chunk in chunks(batches, size=CHUNK):
        *_, code, joined = _words(chunk)
        place = code & np.uint64(SIEVE - 1)
        frequent = (sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        joined = joined & frequent & np.append(frequent[1:], False)[:len(frequent)]
        padded = np.concatenate([code, np.zeros(LONGEST, np.uint64)])
        joined = np.concatenate([joined, np.zeros(LONGEST, bool)])
        at = np.flatnonzero(joined)
        rows, inside = [padded[at]], np.ones(len(at), bool)
        for k in range(1, LONGEST):
            inside = inside & joined[at + k - 1]
            rows.append(np.where(inside, padded[at + k], np.uint64(0)))
        yield np.stack(rows)


def _prefixes(suffixes: np.ndarray) -> np.ndarray:
    """A hash of the first 1, 2, ... words of each suffix, one row per length."""
    hashes = [mix(suffixes[0])]
    for words in suffixes[1:]:
        hashes.append(mix(hashes[-1] * np.uint64(0x9E3779B97F4A7C15) + words))
    return np.stack(hashes)


def _prefix_groups(rows: DataFrame, sieve: np.ndarray, words: int) -> np.ndarray:
    """The group of each prefix by its length and hash; -1 where the prefix must be longer.

    The table has some eight entries per group and length, and counts are added up for entries, not for prefixes.
    """
    buckets = max(64, 1 << (8 * words // GROUP).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((LONGEST, buckets), np.int64)
        for suffixes in _suffixes(batches, sieve):
            for k, hashes in enumerate(_prefixes(suffixes)):
                total[k] += np.bincount((hashes % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    sizes = np.zeros(LONGEST * buckets, np.int64)
    found = rows.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    sizes[found["at"].to_numpy()] = found["n"].to_numpy()
    group = np.full(len(sizes), -1)
    fits = (sizes <= GROUP) | (np.arange(len(sizes)) >= (LONGEST - 1) * buckets)
    group[fits] = np.cumsum(sizes[fits]) // GROUP
    level = np.repeat(np.arange(LONGEST), buckets)
    return (np.where(fits, group * LONGEST + level, -1)).reshape(LONGEST, buckets)  # a group holds prefixes of one length


def _packed(suffixes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word codes as numbers: 0 past the end, 1 for those listed apart, else 2 and up by place in ``common``."""
    place = np.searchsorted(common, suffixes)
    place[place == len(common)] = 0
    known = common[place] == suffixes if len(common) else np.zeros(suffixes.shape, bool)
    return np.where(suffixes == 0, 0, np.where(known, place + 2, 1)).astype(np.uint16), suffixes[~known & (suffixes != 0)]


def _unpacked(numbers: np.ndarray, others: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Suffixes, a row per word place, from blocks of ``sizes`` suffixes that were packed by themselves."""
    codes = np.concatenate([np.zeros(2, np.uint64), common])[numbers]
    codes[numbers == 1] = others
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = LONGEST * start + np.arange(len(start)) - start
    return np.stack([codes[place + k * np.repeat(sizes, sizes)] for k in range(LONGEST)])


def _deal(batches: Iterator[pa.RecordBatch], sieve: np.ndarray, groups: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes of each group in a chunk, equal ones once with their number."""
    for suffixes in _suffixes(batches, sieve):
        hashes = _prefixes(suffixes)
        group = np.full(suffixes.shape[1], -1)
        for own, prefix in zip(groups, hashes, strict=True):
            group = np.where(group < 0, own[prefix % np.uint64(groups.shape[1])], group)
        order = np.lexsort((hashes[-1], suffixes[0], group))
        group, hashes, suffixes = group[order], hashes[-1][order], suffixes[:, order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1]))[:len(group)])
        n = np.diff(np.append(first, len(group))).astype(np.int32)
        group, suffixes = group[first], suffixes[:, first]
        limits = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)]), len(group))
        packed = [_packed(suffixes[:, a:z], common) for a, z in zip(limits[:-1], limits[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(group[limits[:-1]]), pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(n)),
             pa.array([x.ravel().view(np.int16) for x, _ in packed], pa.list_(pa.int16())),
             pa.array([x.view(np.int64) for _, x in packed], pa.list_(pa.int64()))], ["group", "n", "words", "others"])


def subtree_counts(suffixes: np.ndarray, n: np.ndarray, least: int, complete: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes of two words and more of the tree of ``suffixes`` (a row per word place), with the sum of ``n`` over their leaves.

    Nodes under ``least`` are left out from ``complete`` words on.
    """
    order = np.lexsort(suffixes[::-1])
    suffixes, n = suffixes[:, order], n[order]
    opens = np.append(True, suffixes[0, 1:] != suffixes[0, :-1])
    for k in range(1, len(suffixes)):
        opens[1:] |= suffixes[k, 1:] != suffixes[k, :-1]
        first = np.flatnonzero(opens)
        total = np.add.reduceat(n, first)
        kept = (suffixes[k, first] != 0) & ((total >= least) | (k + 1 < complete))
        yield suffixes[:k + 1, first[kept]].T, total[kept]


def _phrase_counts(rows: DataFrame, sieve: np.ndarray, groups: np.ndarray, common: np.ndarray, least: int) -> DataFrame:
    """(codes, n) of phrases of two words and more."""
    dealt = rows.mapInArrow(lambda b: _deal(b, sieve, groups, common), "group bigint, n array<int>, words array<smallint>, others array<bigint>")

    def grow(table: pa.Table) -> pa.Table:
        flat = lambda c: table[c].combine_chunks().flatten().to_numpy()
        suffixes = _unpacked(flat("words").view(np.uint16), flat("others").view(np.uint64), pc.list_value_length(table["n"]).to_numpy(), common)
        codes, totals = [pa.array([], pa.list_(pa.int64()))], [np.zeros(0, np.int64)]
        for phrases, n in subtree_counts(suffixes, flat("n").astype(np.int64), least, table["group"][0].as_py() % LONGEST + 1):
            codes.append(pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * phrases.shape[1], pa.array(phrases.ravel().view(np.int64))))
            totals.append(n)
        return pa.table({"codes": pa.concat_arrays(codes), "n": np.concatenate(totals)})

    return (dealt.groupBy("group").applyInArrow(grow, "codes array<bigint>, n bigint")
            .groupBy("codes").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def cut_score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)), exact up to products of 38 digits."""
    product = lambda *columns: reduce(Column.__mul__, (F.col(c).cast("decimal(19,0)") for c in columns))
    return F.call_function("div", product(a, n) * 1000, product(left, right))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that hold together most.

    Texts are lower-cased (A-Z), cut at punctuation and line ends and split at blanks.  Of the phrases of two to five
    words that occur ``a`` >= ``least`` times, each is cut in two where that gives the lowest score
    floor(1000 * a * n / (l * r)), the first such cut counting; l and r are the counts of both parts and n that of
    all words.  A phrase within a longer one that is as frequent is left out.  Ties in the score go to the
    more frequent phrase, then by the phrase's bytes.

    A null text is empty, a null language is ``und``.  Other columns are ignored.  Without a frequent phrase there
    are no rows.  Words are told apart by 64-bit hashes.
    """
    checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    rows = docs.select(F.xxhash64(lang).alias("seed"), lang.alias("lang"), F.col(text_column).alias("text"))
    counted = (rows.mapInArrow(_count_words, "lang string, word string, code bigint, n bigint")
               .groupBy("lang", "word").agg(F.first("code").alias("code"), F.sum("n").alias("n"))
               .where(F.col("word").isNull() | (F.col("n") >= least)).checkpoint())
    words, totals = counted.where("word IS NOT NULL"), counted.where("word IS NULL").select("lang", F.col("n").alias("words"))
    sieve = _sieve(words)
    groups = _prefix_groups(rows, sieve, totals.agg(F.sum("words")).first()[0] or 0)
    common = np.sort(words.orderBy(F.desc("n"), "code").limit(COMMON).select("code").toArrow()["code"].to_numpy().view(np.uint64))
    phrases = _phrase_counts(rows, sieve, groups, common, least).checkpoint()

    shorter = [phrases.where(F.size("codes") > 2).select(F.slice("codes", start, F.size("codes") - 1).alias("codes"), "n") for start in (1, 2)]
    within = reduce(DataFrame.unionByName, shorter).groupBy("codes").agg(F.max("n").alias("longer"))
    own = phrases.join(within, "codes", "left").where(F.coalesce(F.col("longer") < F.col("n"), F.lit(True))).select("codes", F.col("n").alias("a"))
    named = own.select("codes", F.posexplode("codes").alias("at", "code")).join(words.select("lang", "word", "code"), "code").groupBy("codes").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))

    parts = phrases.unionByName(words.select(F.array("code").alias("codes"), "n"))
    cut = own.select("*", F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k")).select(
        "*", F.slice("codes", F.lit(1), F.col("k")).alias("before"), F.slice("codes", F.col("k") + 1, F.size("codes")).alias("after"))
    sized = (cut.join(parts.select(F.col("codes").alias("before"), F.col("n").alias("l")), "before")
             .join(parts.select(F.col("codes").alias("after"), F.col("n").alias("r")), "after")
             .join(named, "codes").join(totals, "lang"))
    lowest = sized.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("words").alias("n"), F.min(F.struct(cut_score("a", "words", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
