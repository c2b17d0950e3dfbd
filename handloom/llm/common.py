"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Limit what one Arrow batch brings to a Python worker, so long texts cannot fill it."""
    spark.conf.set(BATCH_BYTES, size)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared store and read it from there.

    An intermediate result that feeds several plans is computed once, and a
    lost executor costs a read of the files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
