"""Addresses and boroughs: recovered coordinates, repeat callers and boundary mismatches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.functions import percent_half_up, place_name
from civicqa.operators.analyses import board_borough
from civicqa.operators.joins import left_join_spreading_nulls
from civicqa.schema import BOROUGHS, CLOSED_STATUS, FACT_COLUMNS

#: End of a request that is still open.
STILL_OPEN = "9999-12-31"


def _place() -> Column:
    """Address and city as one text; NULL when a part is.  Neither part holds a line break any more, so it is unique."""
    return F.concat(place_name(F.col("incident_address")), F.lit("\n"), place_name(F.col("city")))


def _known_coordinates(placed: DataFrame) -> DataFrame:
    """Per place (``_known``) the pair that most located rows have, as ``_best``, and the number of pairs."""
    pairs = (placed.where(~F.col("is_geocoding_failed") & F.col("_place").isNotNull())
             .groupBy("_place", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_rows")))
    order = F.struct((-F.col("_rows")).alias("_neg"), "latitude", "longitude")
    return pairs.groupBy(F.col("_place").alias("_known")).agg(F.min(order).alias("_best"), F.count(F.lit(1)).alias("_locations"))


def recover_coordinates(flagged: DataFrame) -> DataFrame:
    """Rows whose geocoding failed, with the coordinates most other rows at their address have.

    Addresses and cities are compared without regard to case and extra white
    space.  Ties go to the smallest latitude, then longitude; pairs are never
    averaged.  ``supporting_rows`` counts the rows behind the pair and
    ``known_locations`` the distinct pairs at the address; without any, the
    coordinates are NULL and both counts 0.
    """
    placed = flagged.select("unique_key", place_name(F.col("incident_address")).alias("address"),
                            place_name(F.col("city")).alias("city"), "latitude", "longitude", "is_geocoding_failed", _place().alias("_place"))
    failed = placed.where("is_geocoding_failed").select("unique_key", "address", "city", "_place")
    return left_join_spreading_nulls(failed, _known_coordinates(placed), "_place", "_known").select(
        "unique_key", "address", "city", "_best.latitude", "_best.longitude",
        F.coalesce(-F.col("_best._neg"), F.lit(0)).cast("bigint").alias("supporting_rows"),
        F.coalesce("_locations", F.lit(0)).cast("bigint").alias("known_locations"))


def repaired_fact(flagged: DataFrame) -> DataFrame:
    """Fact rows, with those that failed only for what other rows can tell, repaired and marked.

    Missing or wrong coordinates are taken from other rows at the address, as in ``recover_coordinates``.  An
    unknown borough is the one that the community board names, or else the one that most rows
    at the address have, ties going to the first in the alphabet; otherwise it stays.  Rows with a blocking
    time problem, or without coordinates even so, are left out.
    """
    placed = flagged.withColumn("_place", _place())
    counted = (placed.where(F.col("borough").isin(BOROUGHS) & F.col("_place").isNotNull()).groupBy("_place", "borough").agg(F.count(F.lit(1)).alias("_rows")))
    common = counted.groupBy(F.col("_place").alias("_known")).agg(F.min(F.struct(-F.col("_rows"), F.col("borough").alias("name"))).alias("_borough"))
    told = left_join_spreading_nulls(placed, _known_coordinates(placed).join(common, "_known", "full"), "_place", "_known")

    failed = F.col("is_geocoding_failed")
    named = F.when(~F.coalesce(F.col("borough").isin(BOROUGHS), F.lit(False)),
                   F.coalesce(board_borough(F.upper(F.trim(F.col("community_board")))), "_borough.name"))
    repairs = {
        "latitude": F.when(failed, F.col("_best.latitude")).otherwise(F.col("latitude")),
        "longitude": F.when(failed, F.col("_best.longitude")).otherwise(F.col("longitude")),
        "borough": F.coalesce(named, "borough"),
    }
    return (told.where(~F.col("is_timeline_inverted") & ~F.col("is_response_time_outlier") & (~failed | F.col("_best").isNotNull()))
            .select(*[repairs.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS], failed.alias("coordinates_recovered"), named.isNotNull().alias("borough_recovered")))


def repeat_callers(staged: DataFrame) -> DataFrame:
    """Per address, day and channel: requests made while an earlier one of their type was still open there.

    ``staged`` holds the current rows of each request.  The earlier request
    must have another key and have been created strictly before on the same
    UTC day.  Rows are not paired: for each moment of creation the latest end
    among all earlier rows decides.  Only where that row is the request's own
    (a key with several rows) are the others at the place looked up.
    """
    place = ["address", "_type", "created_day"]
    closed = F.coalesce(F.col("status") == CLOSED_STATUS, F.lit(False))
    rows = staged.select(
        "unique_key", "channel", place_name(F.col("incident_address")).alias("address"),
        F.nullif(F.upper("complaint_type"), F.lit("")).alias("_type"), F.to_date("created_at").alias("created_day"), "created_at",
        F.coalesce("closed_at", F.when(~closed, F.lit(STILL_OPEN).cast("timestamp"))).alias("_end"),
    ).where("unique_key IS NOT NULL AND address IS NOT NULL AND _type IS NOT NULL AND created_at IS NOT NULL").distinct()
    lasting = F.when(F.col("_end") > F.col("created_at"), F.struct("_end", F.col("unique_key").alias("_key")))
    earlier = Window.partitionBy(*place).orderBy("created_at").rowsBetween(Window.unboundedPreceding, -1)
    moments = (rows.groupBy(*place, "created_at").agg(F.max(lasting).alias("_last"))
               .withColumn("_open", F.max("_last").over(earlier)).where("_open._end > created_at").drop("_last"))
    met = rows.join(moments, [*place, "created_at"])
    own = F.col("_open._key") == F.col("unique_key")
    others = rows.select(*[F.col(c).alias(f"_o{c}") for c in [*place, "created_at", "unique_key", "_end"]])
    same_place = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_o{c}") for c in place])
    looked_up = met.where(own).join(
        others, same_place & (F.col("unique_key") != F.col("_ounique_key"))
        & (F.col("_ocreated_at") < F.col("created_at")) & (F.col("_o_end") > F.col("created_at")), "left_semi")
    return (met.where(~own).unionByName(looked_up).groupBy("address", "created_day", "channel")
            .agg(F.count_distinct("unique_key").alias("repeat_requests")))


def boundary_mismatches(flagged: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per agency, geocoded rows that lie in another borough's box than the borough they name.

    Only rows naming a borough of ``boxes`` are checked.  Boxes may overlap: a
    row inside its own borough's box is never a mismatch.  The boxes are
    configuration, one row per borough, and become part of the scan's filter.
    """
    inside = {}
    for b in boxes.collect():
        bound = {c: F.lit(b[c]).cast("decimal(38,18)") for c in boxes.columns if c != "borough"}
        inside[b["borough"]] = (F.col("latitude").between(bound["min_latitude"], bound["max_latitude"])
                                & F.col("longitude").between(bound["min_longitude"], bound["max_longitude"]))
    anywhere = reduce(lambda a, b: a | b, inside.values(), F.lit(False))
    at_home = reduce(lambda a, b: a | b, [(F.col("borough") == name) & i for name, i in inside.items()], F.lit(False))
    checked = flagged.where(~F.col("is_geocoding_failed") & F.col("borough").isin(list(inside)))
    counts = checked.groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("checked_rows"), F.count_if(anywhere & ~at_home).alias("mismatched_rows"),
        F.count_if(~anywhere).alias("outside_all_boxes"))
    return counts.withColumn("pct_mismatched", percent_half_up("mismatched_rows", "checked_rows"))
