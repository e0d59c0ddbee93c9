"""How far one field determines another, to learn which fields can check or repair which.

Value pairs are counted once per two fields, partially on each task; both directions
and the baseline are then worked out from these counts, without another look at the rows.
Numbers stand for the texts, which makes every step of the counting several times cheaper.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["agency_code", "agency_name", "complaint_type", "descriptor", "location_type", "incident_address", "street_name", "city",
          "incident_zip", "borough", "community_board", "bbl", "park_facility_name", "park_borough"]


def _present(field: str) -> Column:
    """The value, or NULL if it is missing: empty or marked as unspecified."""
    value = F.col(field)
    return F.when((value != "") & ~F.contains(F.lower(value), F.lit("unspecified")), value)


def _numbered(staged: DataFrame, fields: list[str], bits: int = 64) -> DataFrame:
    """The fields with a number for each value; different values of a field have different numbers.

    The numbers are hashes of ``bits`` bits.  Should two values share one, which a second hash tells, all get new numbers.
    """
    given = staged.select(*[_present(f).alias(f) for f in fields])
    number = lambda f, seed: F.shiftrightunsigned(F.xxhash64(F.lit(seed), f), 64 - bits) if bits < 64 else F.xxhash64(F.lit(seed), f)
    for seed in count():
        values = given.select(F.explode(F.array(*[F.when(F.col(f).isNotNull(), F.struct(
            F.lit(i).alias("field"), number(f, seed).alias("number"), F.xxhash64(f, F.lit(seed)).alias("other"))) for i, f in enumerate(fields)])).alias("v"))
        if values.where("v IS NOT NULL").select("v.*").distinct().groupBy("field", "number").count().where("count > 1").isEmpty():
            break
    rest = [c for c in staged.columns if c not in fields]  # worked out too, so that malformed texts in them are noticed
    return staged.select(*[F.when(_present(f).isNotNull(), number(_present(f), seed)).alias(f) for f in fields], F.hash(F.lit(0), *rest).alias("_rest")).checkpoint()


def _rounds(fields: list[str]) -> list[list[tuple[str, str]]]:
    """All pairs of fields, dealt into rounds in which no field comes twice."""
    rounds: dict[int, list[tuple[str, str]]] = {}
    for (i, a), (j, b) in combinations(enumerate(fields), 2):
        rounds.setdefault((i + j) % len(fields), []).append((a, b))
    return list(rounds.values())


def field_dependencies(staged: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """One row per ordered pair of different fields.

    Compared are rows with both values whose determinant value occurs in two such rows or more: ``compared_rows``,
    holding ``determinant_values``.  ``agreeing_rows`` have the dependent value that is most frequent for their determinant
    value, ``baseline_rows`` the one that is most frequent among all compared rows.
    """
    rounds = _rounds(fields)
    asked = {pair: i for i, pair in enumerate((p for r in rounds for p in r), 1)}  # the other direction has the negative number
    both = lambda a, b: F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(asked[a, b]).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y")))
    numbered = _numbered(staged, fields)
    # Each round is counted in tasks of its own, so that a task never holds a field of many values paired with all others.
    given = reduce(DataFrame.unionByName, [numbered.select(F.explode(F.array(*[both(a, b) for a, b in r])).alias("p")) for r in rounds])
    pairs = given.where("p IS NOT NULL").select("p.*").groupBy("pair", "x", "y").agg(F.count("*").alias("n")).checkpoint()
    every = pairs.unionByName(pairs.select((-F.col("pair")).alias("pair"), F.col("y").alias("x"), F.col("x").alias("y"), "n"))

    per_value = every.groupBy("pair", "x").agg(F.sum("n").alias("rows"), F.max("n").alias("top"), F.min("y").alias("y")).checkpoint()
    compared = per_value.where("rows > 1").groupBy("pair").agg(
        F.sum("rows").alias("compared_rows"), F.count("*").alias("determinant_values"), F.sum("top").alias("agreeing_rows"))
    # A determinant value in one row only has a single dependent value, whose count is taken off again.
    dependent = every.select("pair", "y", "n").unionByName(per_value.where("rows = 1").select("pair", "y", F.lit(-1).cast("bigint").alias("n")))
    baseline = dependent.groupBy("pair", "y").agg(F.sum("n").alias("n")).groupBy("pair").agg(F.max("n").alias("baseline_rows"))

    named = staged.sparkSession.createDataFrame([r for (a, b), i in asked.items() for r in ((i, a, b), (-i, b, a))], "pair int, determinant string, dependent string")
    counts = ["compared_rows", "determinant_values", "agreeing_rows", "baseline_rows"]
    return (named.join(compared, "pair", "left").join(baseline, "pair", "left")
            .select("determinant", "dependent", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts]))
