"""Typed readers for the marketplace tables and the table bundle.

A :class:`Tables` bundle maps table names to DataFrames.  Reading is lazy:
a table is scanned only when an operator uses it, with its declared schema,
so Parquet column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .schemas import ALL_TABLES, DERIVED


class Tables(Mapping):
    """An immutable bundle of marketplace tables (a snapshot).

    ``t.products`` and ``t["products"]`` both give the DataFrame.  Tables that
    only change jobs create (``wishlist``, ``complaints``) start empty.
    Change operators return a new bundle through :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 source: str | None = None, fmt: str = "parquet"):
        self._spark = spark
        self._frames = dict(frames or {})
        self._source = source
        self._fmt = fmt

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def _load(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in ALL_TABLES:
            raise KeyError(name)
        schema = ALL_TABLES[name]
        if name in DERIVED or self._source is None:
            df = self._spark.createDataFrame([], schema)
        else:
            df = read_table(self._spark, self._source, name, self._fmt)
        self._frames[name] = df
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self._load(name)
        except KeyError as err:
            raise AttributeError(name) from err

    def __iter__(self):
        return iter(ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for new versions."""
        merged = {name: self._load(name) for name in self._frames}
        merged.update(frames)
        return Tables(self._spark, merged, self._source, self._fmt)


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def stream_path(source: str, name: str, fmt: str = "parquet") -> str:
    """Path a file stream source can watch for a table.

    A table stored as a folder (a growing log) is watched as that folder; a
    single file is matched through a one-file glob, as a stream source
    needs a folder or a pattern.
    """
    path = table_path(source, name, fmt)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One stored table with its declared schema (Parquet, CSV with header, or JSON lines)."""
    schema = ALL_TABLES[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true")
    return reader.load(table_path(source, name, fmt))


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> Tables:
    """The bundle of marketplace tables stored below ``source``."""
    return Tables(spark, source=source, fmt=fmt)


def bundle_from(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
    """A bundle from DataFrames held in memory (tables not given start empty)."""
    return Tables(spark, frames)
