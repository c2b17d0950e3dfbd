"""Persisting tables and publishing versioned snapshots.

Plain Parquet has no transactions, so a snapshot is published the way a
reader can trust: every table of the bundle is written to a folder of a new
version, and only then is a marker file written.  Readers take the newest
version that has a marker, so they never see a half-written bundle.
Existing versions are never overwritten or read and written in place.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import list_dir, new_run_dir, path_exists, read_text, store_root, write_text
from .schemas import ALL_TABLES
from .tables import Tables

MARKER = "_PUBLISHED"


def persist_table(df: DataFrame, name: str, path: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder and return the table read back.

    Rows that differ in the columns ``by`` lie apart, so a filter on those reads only its own.

    Reading back cuts the lineage: later steps scan the written files rather
    than recomputing the plan, and a lost executor costs a file re-read.
    """
    spark = df.sparkSession
    target = path or new_run_dir(spark, name)
    df.write.mode("errorifexists").partitionBy(*by).parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(df.columns)


def _new_version_id() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(t: Tables, store: str | None = None, tables: list[str] | None = None,
                     version: str | None = None, meta: dict | None = None) -> DataFrame:
    """Write every table of the bundle as a new version and publish it with a marker.

    Returns one row per table written with its row count, counted from the
    written files.
    """
    spark = t.spark
    store = (store or f"{store_root(spark)}/snapshots").rstrip("/")
    version = version or _new_version_id()
    base = f"{store}/{version}"
    if path_exists(spark, base):
        raise FileExistsError(f"snapshot version {version} already exists")
    names = tables or list(ALL_TABLES)

    def write_one(name: str):
        target = f"{base}/{name}"
        # An empty table still gets its folder and schema written.
        t[name].write.mode("errorifexists").parquet(target)
        return name, spark.read.schema(ALL_TABLES[name]).parquet(target).count()

    # The tables are independent: their write jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(write_one, names))
    marker = {"version": version, "tables": names, **(meta or {})}
    write_text(spark, f"{base}/{MARKER}", json.dumps(marker))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_files(spark: SparkSession, store: str, version: str, files: dict[str, str],
                  meta: dict | None = None) -> None:
    """Publish tables that are written already, each in the folder named; nothing is copied."""
    marker = {"version": version, "tables": list(files), "files": files, **(meta or {})}
    write_text(spark, f"{store}/{version}/{MARKER}", json.dumps(marker))


def table_files(store: str, version: str, meta: dict) -> dict[str, str]:
    """The folder of each table of a published version."""
    return {name: f"{store}/{version}/{name}" for name in meta["tables"]} | meta.get("files", {})


def published_versions(spark: SparkSession, store: str) -> list[str]:
    return [v for v in list_dir(spark, store) if path_exists(spark, f"{store}/{v}/{MARKER}")]


def snapshot_meta(spark: SparkSession, store: str, version: str) -> dict:
    return json.loads(read_text(spark, f"{store}/{version}/{MARKER}"))


def read_snapshot(spark: SparkSession, store: str, version: str | None = None) -> Tables:
    """The bundle of a published version (the newest when none is named)."""
    versions = published_versions(spark, store)
    if not versions:
        raise FileNotFoundError(f"no published snapshot below {store}")
    version = version or versions[-1]
    meta = json.loads(read_text(spark, f"{store}/{version}/{MARKER}"))
    frames = {name: spark.read.schema(ALL_TABLES[name]).parquet(path)
              for name, path in table_files(store, version, meta).items()}
    return Tables(spark, frames)


__all__ = ["persist_table", "publish_snapshot", "published_versions", "read_snapshot"]
