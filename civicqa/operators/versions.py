"""Request versions across loads: latest state, state as of a time, transitions, history.

"Latest per key" is an aggregate, not a window: ``max`` of a struct that
starts with the load time picks the newest version (ties broken by the
remaining fields, so the choice is deterministic) and aggregates partially on
each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.functions.text import normalize_code
from civicqa.schema import LOADED_AT, RAW_COLUMNS, RAW_FIELDS

HISTORY_COLUMNS = RAW_FIELDS + ["valid_from", "valid_to", "is_current", "version"]
CURRENT_COLUMNS = RAW_FIELDS + ["arrived_at"]


def latest_per_key(df: DataFrame, key: str, order: str, fields: list[str]) -> DataFrame:
    """One row per non-NULL key: the fields of the row with the greatest ``order``.

    Identical copies collapse; differing rows that tie on ``order`` resolve
    to the greatest by their fields, so reruns give the same row.
    """
    others = [f for f in fields if f not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(f) for f in others])).alias("_best")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(*[F.col(key) if f == key else F.col(f"_best.{f}").alias(f) for f in fields]))


def rows_of_latest_load(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """Every row of each non-NULL key's latest load, differing and repeated ones alike."""
    newest = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(LOADED_AT).alias(LOADED_AT))
    return raw.join(newest, [key, LOADED_AT], "left_semi")


def latest_versions(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """The raw table reduced to each key's row from its latest load (all 28 columns)."""
    return latest_per_key(raw, key, LOADED_AT, RAW_COLUMNS)


def state_as_of(raw: DataFrame, as_of: dt.datetime, key: str = "unique_key") -> DataFrame:
    """Each key as it stood at ``as_of`` in load time; keys first loaded later are absent."""
    return latest_versions(raw.where(F.col(LOADED_AT) <= F.lit(as_of)), key)


def per_load_versions(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per (key, load): the load's version of the key (deterministic among differing copies)."""
    others = [f for f in RAW_FIELDS if f != key]
    best = F.max(F.struct(*[F.col(f) for f in others])).alias("_v")
    return (raw.where(F.col(key).isNotNull()).groupBy(key, LOADED_AT).agg(best)
            .select(key, *[F.col(f"_v.{f}").alias(f) for f in others], LOADED_AT)
            .select(*RAW_COLUMNS))


def status_transitions(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """Counts of (status in one load, status in the key's next load), normalised codes."""
    loads = per_load_versions(raw, key).select(key, LOADED_AT, normalize_code(F.col("status")).alias("_status"))
    w = Window.partitionBy(key).orderBy(LOADED_AT)
    pairs = loads.select(key, F.lag("_status").over(w).alias("from_status"), F.col("_status").alias("to_status"),
                         (F.row_number().over(w) > 1).alias("_has_prev"))
    return (pairs.where("_has_prev").groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct(key).alias("keys")))


def _fields_struct(fields: list[str]) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def history_versions(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """Type-2 history: every distinct version of each key with validity intervals.

    A load whose version equals the key's previous version is merged into
    it.  The window partitions by key, and a key has one row per load it
    appears in, so no window partition grows with the table.
    """
    loads = per_load_versions(raw, key)
    w = Window.partitionBy(key).orderBy(LOADED_AT)
    changed = loads.withColumn("_changed", ~_fields_struct(RAW_FIELDS).eqNullSafe(
        F.lag(_fields_struct(RAW_FIELDS)).over(w)))
    kept = changed.where("_changed").drop("_changed")
    return _number_versions(kept.withColumnRenamed(LOADED_AT, "valid_from"), key)


def _number_versions(versions: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.select(*RAW_FIELDS, "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
                           F.row_number().over(w).alias("version"))


def update_history(stored: DataFrame | None, load: DataFrame, key: str = "unique_key") -> DataFrame:
    """The history after ``load``, whose rows may belong to new, late or repeated loads.

    A stored version counts as a row of the load it first appeared in, so a
    late load takes its place between the versions around it, and a changed
    key's previous version is closed.
    """
    if stored is None:
        return history_versions(load, key)
    known = stored.select(*RAW_FIELDS, F.col("valid_from").alias(LOADED_AT))
    return history_versions(load.select(*RAW_FIELDS, LOADED_AT).unionByName(known), key)


def field_changes(versions: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per field that changed between two arrivals of a request.

    ``versions`` holds raw fields and ``arrived_at``.  Where a key arrives in
    several versions at once, each field takes its greatest value.  Texts are
    compared exactly, and NULL differs from ''.  ``location`` is left out: its
    form depends on where a version came from.  The window holds one row per
    arrival of a key.
    """
    fields = [f for f in RAW_FIELDS if f not in (key, "location")]
    arrivals = (versions.where(F.col(key).isNotNull()).groupBy(key, "arrived_at")
                .agg(*[F.max(f).alias(f) for f in fields]))
    before = F.lag(_fields_struct(fields)).over(Window.partitionBy(key).orderBy("arrived_at"))
    pairs = arrivals.withColumn("_old", before).where(F.col("_old").isNotNull())
    changed = F.filter(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_old.{f}").alias("old_value"), F.col(f).alias("new_value")) for f in fields]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return (pairs.select(key, F.col("arrived_at").alias("changed_at"), F.explode(changed).alias("_c"))
            .select(key, "_c.field", "changed_at", "_c.old_value", "_c.new_value"))


def current_state(versions: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per non-NULL key: the fields of its latest-arriving version and that arrival."""
    return latest_per_key(versions, key, "arrived_at", CURRENT_COLUMNS)
