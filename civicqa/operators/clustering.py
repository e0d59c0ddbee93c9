"""Clusters of near-identical spellings per code (edit distance on normalised forms).

Spellings are linked without comparing pairs.  Each form yields variants:
``k`` characters deleted, then ``s`` positions wildcarded, with k + s at
most the allowed edits.  Two forms sharing a variant are within
k_a + k_b + s edits of each other (delete, insert, substitute at the
wildcards), and two forms within the allowed edits always share a variant
with k_a + k_b + s inside the limit (a deletion in either form, or a
wildcard on both for a substitution).  So within one variant group, the
member with the fewest deletions can stand for it: every member it is
allowed to link with is linked to it alone, one edge per member, and the
components are exactly those of the close pairs.  A variant shared by many
spellings therefore costs work linear in them, never all their pairs.

Clusters are the connected components of these links, so a chain of spellings is
one cluster however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.operators.components import connected_components

def name_form(c: Column) -> Column:
    """Lower case, runs of whitespace made one space, outer spaces removed."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def _positions(t: str) -> str:
    """SQL for the character positions 1..length of ``t`` (empty for '')."""
    return f"filter(sequence(1, greatest(length({t}), 1)), p -> p <= length({t}))"


def _deleted_once(t: str) -> str:
    """SQL for the distinct strings ``t`` leaves with one character deleted."""
    return f"array_distinct(transform({_positions(t)}, d -> concat(substr({t}, 1, d - 1), substr({t}, d + 1))))"


def _wildcarded(t: str, most: int) -> str:
    """SQL for (rest, wild) pairs: ``t`` with at most ``most`` (<= 2) sorted positions taken out."""
    out = [f"array(named_struct('rest', {t}, 'wild', cast(array() as array<int>)))"]
    if most >= 1:
        out.append(f"transform({_positions(t)}, w1 -> named_struct("
                   f"'rest', concat(substr({t}, 1, w1 - 1), substr({t}, w1 + 1)), 'wild', array(w1)))")
    if most >= 2:
        out.append(f"flatten(transform({_positions(t)}, w1 -> transform(filter({_positions(t)}, w2 -> w2 > w1), "
                   f"w2 -> named_struct('rest', concat(substr({t}, 1, w1 - 1), substr({t}, w1 + 1, w2 - w1 - 1), "
                   f"substr({t}, w2 + 1)), 'wild', array(w1, w2)))))")
    return f"concat({', '.join(out)})"


def _variants(forms: DataFrame, key: str, max_edits: int) -> DataFrame:
    """(key, form, _rest, _wild, _k): every variant of every form.

    ``_k`` characters are deleted, then the characters at the sorted
    positions ``_wild`` (at most max_edits - k of them) are taken out and
    ``_rest`` is what remains; (rest, wild) identifies the variant exactly,
    whatever characters the text holds.  Deletions and wildcards are
    exploded in steps, one small expression each.
    """
    levels = [forms.select(key, "form", F.col("form").alias("_t"), F.lit(0).alias("_k"))]
    for k in range(1, max_edits + 1):
        levels.append(levels[-1].select(key, "form", F.explode(F.expr(_deleted_once("_t"))).alias("_t"),
                                        F.lit(k).alias("_k")).distinct())
    parts = [lvl.select(key, "form", "_k", F.explode(F.expr(_wildcarded("_t", max_edits - k))).alias("_v"))
             for k, lvl in enumerate(levels)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "form", F.col("_v.rest").alias("_rest"), F.col("_v.wild").alias("_wild"), "_k")


def linking_edges(forms: DataFrame, key: str, max_edits: int = 2) -> DataFrame:
    """(key, form_a, form_b) edges, each within ``max_edits`` (<= 2), whose components are the close pairs'.

    Per (key, variant), the member with the fewest deletions (then the
    smallest form) is the centre; a member links to it when the two
    deletion counts plus the variant's wildcards are within ``max_edits``.
    """
    if not 0 <= max_edits <= 2:
        raise ValueError("variants are built for up to two edits")
    variants = _variants(forms, key, max_edits).checkpoint(eager=True)
    group = [key, "_rest", "_wild"]
    centres = variants.groupBy(*group).agg(F.min(F.struct("_k", "form")).alias("_c"))
    linked = (variants.join(centres, group)
              .where((F.col("form") != F.col("_c.form"))
                     & (F.col("_k") + F.col("_c._k") + F.size("_wild") <= max_edits)))
    return (linked.select(key, F.least("form", "_c.form").alias("form_a"), F.greatest("form", "_c.form").alias("form_b"))
            .distinct())


def connected_labels(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Minimum label per connected component.

    ``nodes``: (key, form, label); ``edges``: (key, form_a, form_b), undirected.
    A chain of spellings takes turns in the logarithm of its length.
    """
    vertex = lambda form: F.struct(F.col(key), F.col(form).alias("form"))
    groups = connected_components(edges.select(vertex("form_a").alias("u"), vertex("form_b").alias("v")))
    grouped = nodes.join(groups.select(f"id.{key}", "id.form", F.col("component_id.form").alias("_group")), [key, "form"], "left")
    grouped = grouped.withColumn("_group", F.coalesce("_group", "form"))
    least = grouped.groupBy(key, "_group").agg(F.min("label").alias("label"))
    return grouped.drop("label").join(least, [key, "_group"]).select(key, "form", "label")


def name_clusters(staged: DataFrame, key: str = "agency_code", name: str = "agency_name",
                  max_edits: int = 2) -> DataFrame:
    """One row per (code, name): the cluster's smallest name and its number of names."""
    names = (staged.where(F.col(key).isNotNull() & F.col(name).isNotNull()).select(key, name).distinct()
             .withColumn("form", name_form(F.col(name))))
    nodes = names.groupBy(key, "form").agg(F.min(name).alias("label"))
    labels = connected_labels(nodes, linking_edges(nodes.select(key, "form"), key, max_edits), key)
    named = names.join(labels, [key, "form"])
    sizes = named.groupBy(key, "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (named.join(sizes, [key, "label"])
            .select(key, name, F.col("label").alias("cluster_name"), "cluster_size"))
