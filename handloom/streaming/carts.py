"""Live cart badges: each buyer's cart size as cart commands stream in.

``foreachBatch`` applies the cart commands of each micro-batch to the newest
cart table with the batch cart job, publishes the next one and appends the new
unit counts of the buyers who sent commands.  The job works on (buyer, product)
slots and sums, so the commands of a busy buyer are spread over many tasks.

The commands applied and each buyer's highest seq are kept beside the cart.  A
command that arrives after later ones of its buyer makes that buyer's cart be
worked out again from the stored one; redelivered copies are skipped.  A restart
continues from the newest published cart, whose marker names its micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.carts import apply_cart_commands
from ..session import new_run_dir
from ..sources.schemas import COMMANDS
from ..sources.snapshots import (persist_table, publish_snapshot, published_versions,
                                 read_snapshot, snapshot_meta)
from ..sources.tables import load_tables, stream_path

CART_KINDS = ["cart_add", "cart_set", "cart_remove", "cart_clear"]
SEQS = "u_id long, last_seq long"


def new_commands(commands: DataFrame, seqs: DataFrame, applied: DataFrame) -> DataFrame:
    """Cart commands not applied before, one copy each; ``late`` if a later one of the buyer was."""
    rows = commands.filter(F.col("kind").isin(CART_KINDS) & F.col("u_id").isNotNull())
    rows = rows.dropDuplicates(["seq"]).join(seqs, "u_id", "left").withColumn(
        "late", F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False)))
    # Only late rows can be copies, so the commands applied so far are not searched for the others.
    late = rows.filter("late").join(applied.select("seq"), "seq", "left_anti")
    return rows.filter("not late").unionByName(late).select(*commands.columns, "late")


def units_of(buyers: DataFrame, cart: DataFrame) -> DataFrame:
    """u_id, units in the cart (0 when it is empty) and last_seq of ``buyers``."""
    units = cart.groupBy("u_id").agg(F.sum("quantity").alias("units"))
    return buyers.join(units, "u_id", "left").select(
        "u_id", F.coalesce("units", F.lit(0)).cast("long").alias("units"), "last_seq")


def run_live_cart_counts(spark: SparkSession, source: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> tuple[str, DataFrame]:
    """Run the stream over everything available, then stop; restartable from its checkpoint.

    Each micro-batch's updated counts are appended with their batch id; the
    current count of a buyer is the one of its latest batch.
    """
    out = out or new_run_dir(spark, "live_cart_counts")
    store = f"{out}/carts"

    def publish(t, buyers: DataFrame, seqs: DataFrame, batch_id: int, applied: list[str]) -> None:
        # one folder per batch and attempt: a retried batch adds an identical copy
        # beside the first instead of rewriting it
        attempt = uuid.uuid4().hex[:12]
        seqs_path = f"{out}/seqs/{batch_id}-{attempt}"
        seqs.write.mode("errorifexists").parquet(seqs_path)
        units_of(buyers, t.cart).write.mode("errorifexists").parquet(
            f"{out}/updates/batch_id={batch_id}/attempt={attempt}")
        publish_snapshot(t, store=store, version=f"v{batch_id + 1:015d}-{attempt}",
                         tables=["cart"], meta={"batch_id": batch_id, "seqs": seqs_path, "applied": applied})

    if not published_versions(spark, store):
        start = load_tables(spark, source)
        buyers = start.cart.filter(F.col("u_id").isNotNull()).select(
            "u_id", F.lit(-1).cast("long").alias("last_seq")).distinct()
        publish(start, buyers, spark.createDataFrame([], SEQS), -1, [])

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions = published_versions(spark, store)
        version = versions[-1]
        meta = snapshot_meta(spark, store, version)
        if meta["batch_id"] >= batch_id:
            return  # this micro-batch was published before a restart
        staged = f"{out}/staging/{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.filter(F.col("kind").isin(CART_KINDS)).write.parquet(f"{staged}/read")
        seqs = spark.read.schema(SEQS).parquet(meta["seqs"])
        applied = (spark.read.schema(COMMANDS).parquet(*meta["applied"]) if meta["applied"]
                   else spark.createDataFrame([], COMMANDS))
        fresh = persist_table(new_commands(spark.read.schema(COMMANDS).parquet(f"{staged}/read"), seqs,
                                           applied), "", f"{staged}/commands")
        commands, now = fresh.drop("late"), read_snapshot(spark, store, version)
        buyers = commands.groupBy("u_id").agg(F.max("seq").alias("last_seq"))
        again = fresh.filter("late").select("u_id").distinct()
        if not again.isEmpty():
            # These buyers start from their stored carts, with all their commands in order.
            stored = read_snapshot(spark, store, versions[0]).cart
            now = now.replace(cart=now.cart.join(again, "u_id", "left_anti").select(*stored.columns)
                              .unionByName(stored.join(again, "u_id", "left_semi")))
            commands = commands.unionByName(applied.join(again, "u_id", "left_semi"))
        change = apply_cart_commands(now.replace(commands=commands))
        cart = persist_table(change.tables.cart, "", f"{staged}/cart")
        publish(change.tables.replace(cart=cart), buyers, seqs.unionByName(buyers).groupBy(
            "u_id").agg(F.max("last_seq").alias("last_seq")), batch_id,
            [*meta["applied"], f"{staged}/commands"])

    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.schema(COMMANDS).parquet(stream_path(source, "commands"))
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out, current_counts(spark, out)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest emitted count per buyer."""
    updates = (spark.read.option("basePath", f"{out}/updates").parquet(f"{out}/updates")
               .withColumn("batch_id", F.col("batch_id").cast("long")))
    return (updates.groupBy("u_id")
            .agg(F.max_by("units", "batch_id").alias("units"))
            .select("u_id", F.col("units").cast("long")))
