"""Published tables that change together.

A publication writes each table into a new folder, then one small file that
names the current folder of every table in the namespace: the release.  Readers
take all folders from the newest release, so they never see a half-written table
or one table's new version beside another's old one, and a publication that fails
changes nothing.  The folders are also registered as tables for SQL, right after the
release.

Folders that recent releases no longer name are removed if this process wrote
them; ``expired_versions`` lists older ones for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RELEASES = "_releases"
KEPT_RELEASES = 3

_written: set[str] = set()


@dataclass(frozen=True)
class Release:
    """The current folder of each table of a namespace; number 0 is the empty state before any publication."""

    number: int
    folders: dict[str, str]


def _path(spark: SparkSession, path: str):
    """A path with its file system, whichever one the cluster uses."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder, sorted by name; nothing if there is no such folder."""
    path, fs = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def releases(spark: SparkSession, root: str, layer: str, last: int = 1) -> list[Release]:
    """The last complete releases of a namespace, newest first."""
    found: list[Release] = []
    for name in reversed(folder_names(spark, f"{root}/{layer}/{RELEASES}")):
        if len(found) == last:
            break
        if re.fullmatch(r"\d{12}\.json", name):
            path, fs = _path(spark, f"{root}/{layer}/{RELEASES}/{name}")
            stream = fs.open(path)
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("}\n"):  # otherwise its writer stopped half-way
                found.append(Release(int(name[:12]), json.loads(text)))
    return found


def current_release(spark: SparkSession, root: str, layer: str) -> Release:
    return next(iter(releases(spark, root, layer)), Release(0, {}))


def read_released(spark: SparkSession, root: str, layer: str, name: str, release: Release | None = None) -> DataFrame | None:
    """A published table as of a release (by default the newest), or None if it was never published."""
    folder = (release or current_release(spark, root, layer)).folders.get(name)
    return spark.read.parquet(f"{root}/{layer}/{folder}") if folder else None


def commit_folders(spark: SparkSession, root: str, layer: str, folders: dict[str, str]) -> Release:
    """Write the next release; only one writer can create a number, the others take the next one."""
    while True:
        before = current_release(spark, root, layer)
        names = [n for n in folder_names(spark, f"{root}/{layer}/{RELEASES}") if re.fullmatch(r"\d{12}\.json", n)]
        release = Release(max([before.number, *(int(n[:12]) for n in names)]) + 1, before.folders | folders)
        path, fs = _path(spark, f"{root}/{layer}/{RELEASES}/{release.number:012}.json")
        try:
            stream = fs.create(path, False)
        except Exception:
            if fs.exists(path):  # another writer was first
                continue
            raise
        stream.write(bytearray((json.dumps(release.folders, sort_keys=True) + "\n").encode()))
        stream.close()
        return release


def _register(spark: SparkSession, layer: str, name: str, df: DataFrame, location: str) -> None:
    """Point the SQL table at a folder; it is created anew only if its columns changed."""
    table = f"`{layer}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")


def publish_tables(tables: dict[str, DataFrame], root: str, layer: str) -> dict[str, DataFrame]:
    """Replace several tables of a namespace in one step and return them read back.

    Tables are written one after the other; readers keep the previous release until all are
    complete.  Tables that are not named keep their folders.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    folders = {}
    for name, df in tables.items():
        folders[name] = f"{name}/version={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{root}/{layer}/{folders[name]}")
        _written.add(f"{root}/{layer}/{folders[name]}")
    release = commit_folders(spark, root, layer, folders)
    stored = {name: read_released(spark, root, layer, name, release) for name in tables}
    for name, df in stored.items():
        _register(spark, layer, name, df, f"{root}/{layer}/{folders[name]}")
    for folder in _written.intersection(expired_versions(spark, root, layer)):
        path, fs = _path(spark, folder)
        fs.delete(path, True)
        _written.discard(folder)
    return stored


def expired_versions(spark: SparkSession, root: str, layer: str, kept: int = KEPT_RELEASES) -> list[str]:
    """Version folders older than all that the last ``kept`` releases name; folders still being written are newer."""
    recent = releases(spark, root, layer, kept)
    found = []
    for name in recent[0].folders if recent else ():
        named = {r.folders[name].partition("/")[2] for r in recent if name in r.folders}
        found += [f"{root}/{layer}/{name}/{v}" for v in folder_names(spark, f"{root}/{layer}/{name}") if v.startswith("version=") and v < min(named)]
    return found
