"""Session settings the jobs rely on, and where jobs keep their state."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Read offset-free timestamp text as UTC and use the cluster's checkpoint folder.

    The feed's timestamps carry no offset and mean UTC.  Reliable
    checkpoints go to the shared folder named by ``spark.checkpoint.dir``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # an object that repeats a key is still an object
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stream progress."""
    prepare(spark)
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return d.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables and stores live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def input_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, so state kept for one input never mixes with another's."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
