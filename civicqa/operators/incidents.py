"""Requests that report one incident: the same kind of complaint, near in place and time, linked in chains.

Requests at the same place on the same day are linked through one of them, so
a place with very many reports costs one row per report, not one per pair.  What
is then compared are places: each with those in its own and the neighbouring cells of a grid as
wide as the largest distance, on the same and the following day.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.functions.timing import elapsed_micros
from civicqa.operators.components import connected_components

FEET, HOURS = 500, 24


def whole_number(text: Column) -> Column:
    """Text of digits after an optional minus as a number; anything else is NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def _places(rows: DataFrame, feet: int, hours: int) -> DataFrame:
    """Per kind, point and day: the smallest key there, and its first and last time of creation."""
    day = F.floor(F.unix_micros("created_at") / F.lit(hours * 3_600_000_000)).alias("day")
    return (rows.groupBy("kind", "x", "y", day).agg(F.min("unique_key").alias("key"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
            .withColumns({"across": F.floor(F.col("x") / feet), "down": F.floor(F.col("y") / feet)}))


def _near_places(places: DataFrame, feet: int, hours: int) -> DataFrame:
    """(u, v): keys of two places near enough in space and time.

    Two cells meet once: on the same day from the smaller one, else from the earlier day.
    """
    later = [(0, a, d) for a, d in product((-1, 0, 1), repeat=2) if (a, d) >= (0, 0)] + [(1, a, d) for a, d in product((-1, 0, 1), repeat=2)]
    steps = F.array(*[F.struct(*[F.lit(n).alias(c) for c, n in zip(("day", "across", "down"), step, strict=True)]) for step in later])
    asking = places.withColumn("step", F.explode(steps)).select(
        "kind", *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in ("day", "across", "down")], F.col("step.day").alias("days"),
        F.col("key").alias("u"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("last").alias("_last"))
    apart = lambda a, b: (F.col(a) - F.col(b)) * (F.col(a) - F.col(b))
    near = apart("x", "_x") + apart("y", "_y") <= feet * feet
    soon = (F.col("days") == 0) | (elapsed_micros(F.col("_last"), F.col("first")) <= hours * 3_600_000_000)
    return asking.join(places, ["kind", "day", "across", "down"]).where(near & soon).select("u", F.col("key").alias("v"))


def linked_reports(rows: DataFrame, feet: int = FEET, hours: int = HOURS) -> DataFrame:
    """(unique_key, incident_key, reports, first_reported_at) for every key that shares an incident with another.

    ``rows`` are staged rows with a key and their place in whole feet, ``x`` and ``y``.  Two keys are linked if
    rows of theirs have the same complaint type, whatever its case, and lie at most ``feet`` and ``hours`` apart.  Rows
    without a place, time or type link with nothing, but count for the first time reported.
    """
    kind = F.lower("complaint_type")
    able = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("created_at").isNotNull() & (kind != "")).withColumn("kind", kind)
    places = _places(able, feet, hours).checkpoint()
    day = F.floor(F.unix_micros("created_at") / F.lit(hours * 3_600_000_000))
    own = able.select("unique_key", "kind", "x", "y", day.alias("day")).join(places, ["kind", "x", "y", "day"]).select(F.col("unique_key").alias("u"), F.col("key").alias("v"))
    found = connected_components(own.unionByName(_near_places(places, feet, hours)))
    members = found.unionByName(found.select(F.col("component_id").alias("id"), "component_id").distinct())
    dated = rows.groupBy(F.col("unique_key").alias("id")).agg(F.min("created_at").alias("first"))
    incidents = members.join(dated, "id").checkpoint()
    sizes = incidents.groupBy("component_id").agg(F.count("*").alias("reports"), F.min("first").alias("first_reported_at"))
    return incidents.join(sizes, "component_id").select(F.col("id").alias("unique_key"), F.col("component_id").alias("incident_key"), "reports", "first_reported_at")
