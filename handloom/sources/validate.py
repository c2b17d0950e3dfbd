"""Validated loading: check declared schemas, resolve duplicate keys, quarantine.

Rows sharing a first-column value are resolved as follows: when all are
identical, one is kept and the copies are dropped; when any differ, all of
them are quarantined, as is a row whose key is NULL.  Nothing else is a
validation error: orphan references, odd case, blanks and bad JSON are kept.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.ranking import bounded_broadcast, cut_lineage
from ..session import new_run_dir
from .schemas import STORED, key_of
from .tables import Tables, read_table, table_path


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def check_schema(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> None:
    """Fail when the file's columns do not carry the declared names and types."""
    if fmt != "parquet":
        return
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(source, name)).schema}
    for field in STORED[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: {found[field.name].simpleString()} found, "
                f"{field.dataType.simpleString()} declared")


def classify_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows with their copy count and status: keep or a quarantine reason.

    Only keys move to find the repeated ones; whole rows are compared for those alone.
    """
    cols = df.columns
    repeated = bounded_broadcast(cut_lineage(
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        .filter("_rows > 1").select(key)))
    single = df.join(repeated, key, "left_anti").select(
        *cols, F.lit(1).cast("long").alias("_copies"),
        F.when(F.col(key).isNull(), F.lit("null_key")).alias("_reason"))
    variants = df.join(repeated, key, "left_semi").groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_copies"))
    clashing = variants.groupBy(key).agg(F.count(F.lit(1)).alias("_variants")).select(
        key, F.when(F.col("_variants") > 1, F.lit("conflicting_duplicates")).alias("_reason"))
    return single.unionByName(variants.join(clashing, key).select(*cols, "_copies", "_reason"))


def validate_tables(spark: SparkSession, source: str, fmt: str = "parquet",
                    out: str | None = None) -> tuple[DataFrame, Tables, str]:
    """Validate every stored table; write kept rows as a snapshot and quarantined rows.

    Returns the per-table counts, the clean bundle (read back from the
    written snapshot) and the output folder.
    """
    out = out or new_run_dir(spark, "validated")
    for name in STORED:
        check_schema(spark, source, name, fmt)

    def one_table(name: str):
        df = read_table(spark, source, name, fmt)
        key = key_of(name)
        staged_path = f"{out}/_staging/{name}"
        classify_rows(df, key).write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        kept = staged.filter(F.col("_reason").isNull()).select(*df.columns)
        kept.write.mode("errorifexists").parquet(f"{out}/snapshot/{name}")
        bad = staged.filter(F.col("_reason").isNotNull())
        bad = bad.select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                         F.to_json(F.struct(*df.columns)).alias("row"),
                         F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
                         .alias("_copy")).drop("_copy")
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine/table={name}")
        stat = staged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col("_reason").isNull(), F.col("_copies") - 1)), F.lit(0))
            .cast("long").alias("rows_dropped"),
            F.coalesce(F.sum(F.when(F.col("_reason").isNotNull(), F.col("_copies"))), F.lit(0))
            .cast("long").alias("rows_quarantined"))
        return name, stat, spark.read.schema(STORED[name]).parquet(f"{out}/snapshot/{name}")

    # The tables are independent: their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        done = list(pool.map(one_table, list(STORED)))
    stats = [stat for _, stat, _ in done]
    frames = {name: frame for name, _, frame in done}
    report = stats[0]
    for s in stats[1:]:
        report = report.unionByName(s)
    report = report.withColumn(
        "rows_kept", F.col("rows_read") - F.col("rows_dropped") - F.col("rows_quarantined"))
    return report, Tables(spark, frames), out
