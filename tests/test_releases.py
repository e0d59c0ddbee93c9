"""Tables that are published together, and what a failed publication leaves behind."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicqa.sources.releases import current_release, expired_versions, publish_tables, read_released


def versions(root: str, name: str) -> list[str]:
    return [v for v in os.listdir(f"{root}/shop/{name}") if v.startswith("version=")]


def test_a_publication_that_fails_half_way_leaves_all_tables_as_they_were(spark, scratch_dir):
    publish_tables({"facts": spark.range(3), "totals": spark.range(1)}, scratch_dir, "shop")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        publish_tables({"facts": spark.range(30), "totals": broken}, scratch_dir, "shop")
    assert current_release(spark, scratch_dir, "shop").number == 1
    assert read_released(spark, scratch_dir, "shop", "facts").count() == spark.table("shop.facts").count() == 3
    assert read_released(spark, scratch_dir, "shop", "totals").count() == spark.table("shop.totals").count() == 1


def test_readers_of_a_release_keep_it_and_old_versions_go(spark, scratch_dir):
    first = publish_tables({"facts": spark.range(1), "names": spark.range(7)}, scratch_dir, "shop")
    release = current_release(spark, scratch_dir, "shop")
    publish_tables({"facts": spark.range(2)}, scratch_dir, "shop")
    assert first["facts"].count() == read_released(spark, scratch_dir, "shop", "facts", release).count() == 1
    for n in range(3, 8):
        publish_tables({"facts": spark.range(n).withColumn("extra", F.lit(n))}, scratch_dir, "shop")
    assert read_released(spark, scratch_dir, "shop", "facts").count() == spark.table("shop.facts").count() == 7
    assert spark.table("shop.facts").columns == ["id", "extra"]
    assert len(versions(scratch_dir, "facts")) == 3 and len(versions(scratch_dir, "names")) == 1
    assert expired_versions(spark, scratch_dir, "shop") == [] and len(expired_versions(spark, scratch_dir, "shop", 1)) == 2
    assert read_released(spark, scratch_dir, "shop", "names").count() == 7


def test_a_release_file_cut_short_is_ignored(spark, scratch_dir):
    publish_tables({"facts": spark.range(4)}, scratch_dir, "shop")
    with open(f"{scratch_dir}/shop/_releases/000000000002.json", "w") as fh:
        fh.write('{"facts": "facts/vers')
    assert read_released(spark, scratch_dir, "shop", "facts").count() == 4
    publish_tables({"facts": spark.range(5)}, scratch_dir, "shop")
    assert current_release(spark, scratch_dir, "shop").number == 3 and read_released(spark, scratch_dir, "shop", "facts").count() == 5
    assert read_released(spark, scratch_dir, "shop", "absent") is None and publish_tables({}, scratch_dir, "shop") == {}
