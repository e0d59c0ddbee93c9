"""Connected components of a graph held in a table of links.

Links are rewired towards the smallest vertex each end can see, first from the
larger neighbours and then from the smaller ones, until every vertex points
straight at the smallest vertex of its component.  The number of turns grows
with the logarithm of the longest path.  Each turn is checkpointed, so a lost
executor repeats one turn at most, and nothing but one checksum per turn reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.session import checkpoint_dir


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest of u and everything u is paired with."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(smallest, "u").withColumn("least", F.least("u", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _with_smallest(down)
    return near.select("u", F.col("least").alias("v")).unionByName(
        near.select(F.col("v").alias("u"), F.col("least").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every vertex in ``links`` (columns u and v) except each component's smallest.

    Vertices may be of any type that can be ordered, structs included.  Links of a vertex with itself
    and links with a null end say nothing and are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("u", "v").where("u <> v").distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).where("u <> v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = now
