"""Licence statements in texts, by ordered signature rules.

A text is reduced to lower-case words.  A rule is tried only where its keyword
occurs.  Where detections overlap, one that lies inside another is dropped; of
two over the same words the earlier rule wins.  Only DataFrame functions are
used, so the scan runs inside the JVM.

Three exact phrases are also located by word position and always reported.
A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.llm.license_rules import NAMED, RULES

#: Phrases that are reported wherever their words stand in sequence, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Everything that separates words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _hits(words: Column) -> Column:
    """Every match of every rule whose keyword occurs: its rule, its turn, the text before it and its own length."""
    rules = [F.struct(F.lit(i).alias("rule"), F.lit(k).alias("keyword"), F.lit(f"(?<= )(?:{p})(?= )").alias("pattern"))
             for i, (_, k, p) in enumerate(RULES)]
    always = len(RULES) - len(NAMED)
    tried = F.when(F.contains(words, F.lit("licen")), F.array(*rules)).otherwise(F.array(*rules[:always]))

    def matches(rule: Column) -> Column:
        gaps = F.split(words, rule["pattern"], -1)
        return F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), lambda match, turn: F.struct(
            rule["rule"].alias("rule"), turn.alias("turn"), F.length(F.get(gaps, turn)).alias("gap"), F.length(match).alias("length")))

    return F.flatten(F.transform(F.filter(tried, lambda r: F.contains(words, r["keyword"])), matches))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, word and phrase counts, the labels found and a confidence.

    ``first_word`` and ``last_word`` are the first and last word at which a phrase starts, or null.
    ``score`` is 1 for an exact phrase or a machine-readable tag, less for weaker signatures, 0 for none.
    Rows keep apart even where ids repeat or are null.
    """
    keywords = sorted({k for _, k, _ in RULES[:len(RULES) - len(NAMED)]} | {"cc by nc", "licen"})
    text = F.coalesce(F.col(text_column), F.lit(""))
    spaced = (docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                          F.trim(F.regexp_replace(text, SEPARATORS, " ")).alias("spaced"))
              .withColumn("n_words", F.when(F.col("spaced") == "", 0).otherwise(_spaces(F.col("spaced")) + 1).cast("long"))
              .withColumn("folded", F.lower("spaced")))
    gated = F.lit(False)
    for k in keywords:
        gated = gated | F.contains(F.col("folded"), F.lit(k))
    words = F.when(gated, F.concat(F.lit(" "), F.translate("spaced", _UPPER, _LOWER), F.lit(" ")))
    read = spaced.select("id", "row", "n_words", words.alias("words"))

    cut = F.split("words", f"(?<= )(?=(?:{'|'.join(PHRASES)}) )", -1)
    placed = read.select("id", "row", "n_words", "words", cut.alias("cut"))
    n_base = F.coalesce(F.size("cut") - 1, F.lit(0))
    found = placed.select(
        "id", "row", "n_words", F.greatest(n_base, F.lit(0)).cast("long").alias("n_base"),
        F.when(n_base > 0, _spaces(F.get("cut", F.lit(0))) - 1).alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - _spaces(F.element_at("cut", -1))).alias("last_word"),
        F.array_compact(F.array(*(F.when(F.contains(F.col("words"), F.lit(f" {p} ")), F.lit(label))
                                  for p, label in PHRASES.items()))).alias("base"),
        F.when(F.col("words").isNotNull(), _hits(F.col("words"))).alias("hits"))

    # One exchange by row serves both windows and the grouping; a row's detections are few or its own.
    each = found.repartition("row").select("*", F.explode_outer("hits").alias("hit")).drop("hits").select("*", "hit.*")
    own = Window.partitionBy("row", "rule").orderBy("turn")
    spans = each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(own)).withColumn("start", F.col("end") - F.col("length"))
    outer = Window.partitionBy("row").orderBy("start", F.desc("end"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    kept = spans.withColumn("covered", F.coalesce(F.max("end").over(outer) >= F.col("end"), F.lit(False)))

    label = F.element_at(F.array(*(F.lit(name) for name, _, _ in RULES)), F.col("rule") + 1)
    tagged = sum(k == "spdx" for _, k, _ in RULES)
    weight = F.when(F.col("rule") < tagged, 1.0).otherwise(F.least(F.lit(0.95), 0.5 + F.col("length") / 60.0))
    shown = F.col("rule").isNotNull() & ~F.col("covered")
    per_row = kept.groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("id", "n_words", "n_base", "first_word", "last_word", "base")),
        F.collect_set(F.when(shown, label)).alias("more"), F.max(F.when(shown, weight)).alias("weight"))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    return per_row.select(
        F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", "more")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("weight", F.lit(0.0))).alias("score"))
