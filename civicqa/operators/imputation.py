"""Predicting an unknown borough from rows where it is known.

A small vote model, trained with aggregates: for each evidence column (ZIP
code, map cell, city, street) the borough most often seen with each value,
its share of that value's rows and the number of rows behind it.  A row with
an unknown borough takes the prediction of its most confident evidence that
has enough support, else the most common borough overall.  Model tables have
one row per distinct evidence value, so they grow with the variety of
places, not with the number of requests; each is broadcast to the rows it
scores when its counted size is under a bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.operators.analyses import grid_cell, zip_class
from civicqa.operators.joins import left_join_spreading_nulls
from civicqa.schema import BOROUGHS

MIN_SUPPORT = 3
# Largest model table (distinct evidence values) sent whole to every task.
BROADCAST_MODEL_ROWS = 1_000_000


def evidence_columns() -> dict[str, Column]:
    z = F.col("incident_zip")
    lat, lon = F.col("latitude"), F.col("longitude")
    cell = F.when(lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0),
                  F.concat_ws(",", grid_cell(lat).cast("string"), grid_cell(lon).cast("string")))
    return {
        "zip": F.when(zip_class(z).isin("zip5", "zip9"), F.substring(z, 1, 5)),
        "cell": cell,
        "city": F.when(F.col("city") != "", F.upper(F.col("city"))),
        "street": F.when(F.col("street_name") != "", F.upper(F.col("street_name"))),
    }


def with_evidence(staged: DataFrame) -> DataFrame:
    return staged.select("*", *[c.alias(f"_ev_{n}") for n, c in evidence_columns().items()])


def train(known: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """Per evidence column: value -> (borough, confidence, support).

    With ``materialize`` each model table is written once to the session's
    checkpoint folder, so sizing it and joining it do not train it twice.
    """
    models = {}
    for n in evidence_columns():
        col = f"_ev_{n}"
        counts = known.where(F.col(col).isNotNull()).groupBy(col, "borough").agg(F.count(F.lit(1)).alias("_n"))
        models[n] = (counts.groupBy(col)
                     .agg(F.max(F.struct("_n", "borough")).alias("_best"), F.sum("_n").alias("_support"))
                     .select(col, F.col("_best.borough").alias(f"_pred_{n}"),
                             (F.col("_best._n") / F.col("_support")).alias(f"_conf_{n}"),
                             F.col("_support").alias(f"_sup_{n}")))
        if materialize:
            models[n] = models[n].checkpoint(eager=True)
    return models


def predict(rows: DataFrame, models: dict[str, DataFrame], fallback: str,
            min_support: int = MIN_SUPPORT, broadcast_rows: int | None = None) -> DataFrame:
    """Rows with predicted_borough, evidence (the column used) and confidence.

    With ``broadcast_rows``, a model table of at most that many rows (one
    row per distinct evidence value, counted here) is broadcast, so the rows
    are not shuffled to meet it; larger models are joined by shuffle.
    """
    out = rows
    for n, model in models.items():
        model = model.withColumnRenamed(f"_ev_{n}", "_model_key")
        if broadcast_rows is not None and model.count() <= broadcast_rows:
            out = out.join(F.broadcast(model), out[f"_ev_{n}"] == model["_model_key"], "left").drop("_model_key")
        else:
            # Rows without this evidence (NULL) are spread over tasks, not hashed into one.
            out = left_join_spreading_nulls(out, model, f"_ev_{n}", "_model_key")
    options = [F.when(F.col(f"_sup_{n}") >= min_support,
                      F.struct(F.col(f"_conf_{n}").alias("confidence"), F.col(f"_sup_{n}").alias("support"),
                               F.lit(n).alias("evidence"), F.col(f"_pred_{n}").alias("borough")))
               for n in models]
    best = reduce(lambda a, b: F.greatest(a, b), options) if len(options) > 1 else options[0]
    chosen = out.withColumn("_choice", best)
    return chosen.select(
        *[c for c in rows.columns if not c.startswith("_ev_")],
        F.coalesce(F.col("_choice.borough"), F.lit(fallback)).alias("predicted_borough"),
        F.coalesce(F.col("_choice.evidence"), F.lit("overall")).alias("evidence"),
        F.col("_choice.confidence").alias("confidence"))


def impute_borough(staged: DataFrame) -> DataFrame:
    """Requests whose borough is not one of the five, with a predicted borough."""
    rows = with_evidence(staged)
    is_known = F.col("borough").isin(BOROUGHS)
    known = rows.where(is_known)
    fallback_row = known.groupBy("borough").count().orderBy(F.desc("count"), "borough").first()
    fallback = fallback_row["borough"] if fallback_row else BOROUGHS[0]
    unknown = rows.where(~F.coalesce(is_known, F.lit(False))).select(
        "unique_key", "created_at", "agency_code", "borough", "incident_zip", "city", "community_board",
        *[f"_ev_{n}" for n in evidence_columns()])
    return predict(unknown, train(known, materialize=True), fallback, broadcast_rows=BROADCAST_MODEL_ROWS)


def holdout_accuracy(staged: DataFrame, folds: int = 5, fold: int = 0,
                     min_support: int = MIN_SUPPORT) -> DataFrame:
    """How well the vote model predicts boroughs it has not seen, per evidence column.

    Rows with a known borough are split by a hash of (unique_key,
    created_at) into ``folds`` parts; the model is trained on all parts but
    ``fold`` and predicts the held-out part, whose true borough is known.
    Every known row is used, either to train or to test.  For each evidence
    column the model fell back on (``overall`` is the most common training
    borough), and for ``all`` rows together: held-out rows, correct
    predictions, accuracy, and the accuracy of always answering the most
    common training borough, the baseline a model must beat.
    """
    rows = with_evidence(staged).where(F.col("borough").isin(BOROUGHS))
    in_fold = F.pmod(F.xxhash64("unique_key", "created_at"), F.lit(folds)) == fold
    train_rows, test_rows = rows.where(~in_fold), rows.where(in_fold)
    majority_row = train_rows.groupBy("borough").count().orderBy(F.desc("count"), "borough").first()
    majority = majority_row["borough"] if majority_row else BOROUGHS[0]
    test_rows = test_rows.select("unique_key", "borough", *[f"_ev_{n}" for n in evidence_columns()])
    predicted = predict(test_rows, train(train_rows, materialize=True), majority, min_support,
                        broadcast_rows=BROADCAST_MODEL_ROWS)
    scored = predicted.select(
        "evidence", (F.col("predicted_borough") == F.col("borough")).alias("_hit"),
        (F.col("borough") == F.lit(majority)).alias("_base_hit"))
    return (scored.rollup("evidence")
            .agg(F.grouping("evidence").alias("_total"), F.count(F.lit(1)).alias("held_out_rows"),
                 F.count_if("_hit").alias("correct"), F.count_if("_base_hit").alias("_base"))
            .select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("evidence")).alias("evidence"),
                    "held_out_rows", "correct",
                    (F.col("correct") / F.col("held_out_rows")).alias("accuracy"),
                    (F.col("_base") / F.col("held_out_rows")).alias("majority_accuracy")))
