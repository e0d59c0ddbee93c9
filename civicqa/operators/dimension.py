"""Canonical agency names: aggregate spellings first, then rank the small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def variant_counts(df: DataFrame, key: str = "agency_code", name: str = "agency_name") -> DataFrame:
    """Rows per (code, name) for non-NULL codes; a NULL name is its own group.

    The aggregate runs partially on the map side, so a code holding a large
    share of the rows shuffles only one partial count per task.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key, name)
            .agg(F.count(F.lit(1)).alias("name_occurrences")))


def rank_variants(counts: DataFrame, key: str = "agency_code", name: str = "agency_name") -> DataFrame:
    """Rank each code's names by count (ties broken by name, NULL last) and count variants."""
    by_code = Window.partitionBy(key)
    ranked = by_code.orderBy(F.col("name_occurrences").desc(), F.col(name).asc_nulls_last())
    return counts.select(
        key, name, "name_occurrences",
        F.row_number().over(ranked).cast("bigint").alias("name_rank"),
        F.count(F.lit(1)).over(by_code).alias("distinct_name_variants"),
    )


def canonical_names(staged: DataFrame, key: str = "agency_code", name: str = "agency_name") -> DataFrame:
    """One row per code: most frequent name, its count, the number of variants."""
    return names_from_counts(variant_counts(staged, key, name), key, name)


def names_from_counts(counts: DataFrame, key: str = "agency_code", name: str = "agency_name") -> DataFrame:
    """The same from rows per (code, name).

    The top name is the smallest (-count, name is NULL, name), the same
    order ``rank_variants`` ranks by, taken as an aggregate: a code with
    very many spellings is reduced partially on each task instead of being
    sorted whole in one window partition.
    """
    order = F.struct((-F.col("name_occurrences")).alias("_neg"), F.col(name).isNull().alias("_null"),
                     F.col(name).alias("_name"), F.col("name_occurrences").alias("_n"))
    best = (counts.groupBy(key)
            .agg(F.min(order).alias("_best"), F.count(F.lit(1)).alias("distinct_name_variants")))
    return best.select(key, F.col("_best._name").alias("canonical_name"),
                       F.col("_best._n").alias("name_occurrences"), "distinct_name_variants",
                       (F.col("distinct_name_variants") > 1).alias("has_name_inconsistency"))


def variants_by_year(staged: DataFrame) -> DataFrame:
    """Spellings per code and UTC year of creation, with row counts."""
    return (staged.where(F.col("agency_code").isNotNull())
            .groupBy("agency_code", F.year("created_at").alias("created_year"), "agency_name")
            .agg(F.count(F.lit(1)).alias("rows")))


# Largest dimension (one row per code) sent whole to every task.
BROADCAST_DIMENSION_ROWS = 1_000_000


def attach_canonical_name(fact: DataFrame, dimension: DataFrame,
                          broadcast_rows: int = BROADCAST_DIMENSION_ROWS) -> DataFrame:
    """Fact rows with the code's canonical name appended.

    The dimension has one row per code, so it grows with the number of
    agencies, not with the requests.  It is materialised once in the
    checkpoint folder and counted; under ``broadcast_rows`` it is broadcast,
    so fact rows are never shuffled by code (a code holding a large share of
    the rows would otherwise land in one task), and above it the join is
    sort-merged.
    """
    dim = dimension.select(F.col("agency_code").alias("_code"),
                           F.col("canonical_name").alias("canonical_agency_name")).checkpoint(eager=True)
    if dim.count() <= broadcast_rows:
        dim = F.broadcast(dim)
    return (fact.join(dim, fact["agency_code"] == dim["_code"], "left")
            .drop("_code"))
