"""Table scans and publication.

Published tables are versioned Parquet folders under a lake root (see
``releases``), registered as external tables in a namespace per layer (``raw``,
``marts``, ...).  The lake root is an argument; callers usually take it from the
session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicqa.schema import RAW_SCHEMA
from civicqa.sources.releases import publish_tables


def read_raw_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed service requests with the fixed all-text schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Rebuild a table in full inside its layer's namespace and return it read back.

    Readers keep the previous version until the new one is complete.
    """
    return publish_tables({name: df}, root, layer)[name]
