"""Keep all snapshot tables current by applying the request log as a stream.

``foreachBatch`` receives each micro-batch of commands, drops seqs at or below
the last applied one (recorded in the newest published snapshot's marker, so a
restart re-applies nothing), keeps one copy per seq as it parses, applies the
change jobs to the newest snapshot and publishes the next version.  The
stream's own checkpoint records which input was consumed.

Within a micro-batch each kind of command is applied by its change job, against
roles, products, carts and coupons as they stood at the command's moment (see
``operators.replay``), so the result is that of one command at a time, however the
log is cut into batches.  Coupon claims not yet used are kept beside the snapshot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..operators.checkout import add_orders, mark_ordered
from ..operators.replay import CLAIMS, as_of_log, replay_checkouts, settle_accounts
from ..session import new_run_dir
from ..sources.commands import parse_commands, quarantined_commands
from ..sources.schemas import ALL_TABLES, COMMANDS
from ..sources.snapshots import (persist_table, publish_files, publish_snapshot, published_versions,
                                 read_snapshot, snapshot_meta, table_files)
from ..sources.tables import Tables, load_tables, stream_path

# Jobs of one kind each, in the order in which one may need rows that another made.
CHANGE_JOBS = [
    (changes.register_users, ["users", "seller_profiles"]),
    (changes.update_user_names, ["users"]),
    (changes.update_shops, ["seller_profiles"]),
    (changes.moderate_sellers, ["users"]),
    (changes.grant_admins, ["users"]),
    (changes.load_coupons, ["coupons"]),
    (changes.add_products, ["products", "product_images"]),
    (changes.edit_products, ["products"]),
    (changes.replace_images, ["product_images"]),
    (changes.moderate_products, ["products"]),
    (changes.submit_requests, ["custom_requests"]),
    (changes.decide_requests, ["custom_requests"]),
    (changes.upsert_reviews, ["reviews"]),
    (changes.toggle_wishlist, ["wishlist"]),
    (changes.file_complaints, ["complaints"]),
    (changes.cancel_orders, ["shop_orders"]),
    (changes.delete_products, ["products", "product_images"]),
]


@dataclass
class Applied:
    """Where a batch left what it wrote: the changed tables, open coupon claims and refusals."""

    paths: dict[str, str]
    claims: str
    rejected: DataFrame


def apply_batch(t: Tables, commands: DataFrame, staging: str, claims: DataFrame | None = None) -> Applied:
    """Apply one batch of commands to the bundle, as if one at a time in seq order.

    The tables each job changes are written to ``staging`` and read back
    before the next job, so every job plans against files rather than an
    ever-deeper chain of earlier plans.
    """
    paths: dict[str, str] = {}

    def keep(now: Tables, changed: Tables, names: list[str], step: str) -> Tables:
        frames = {}
        for name in names:
            paths[name] = f"{staging}/{step}/{name}"
            frames[name] = persist_table(changed[name], name, paths[name])
        return now.replace(**frames)

    # Each job reads one kind of command, dozens of times in all.
    parsed = persist_table(parse_commands(t.replace(commands=commands)), "parsed", f"{staging}/parsed", ["kind"])
    moment = as_of_log(t, parsed)
    sold = replay_checkouts(moment, claims)
    refused = [quarantined_commands(parsed).select("seq", "reason"), moment.late, sold.rejected]
    now = moment.tables
    for step, (job, written) in enumerate(CHANGE_JOBS):
        change = job(now, moment.parsed)
        refused.append(persist_table(change.rejected, "", f"{staging}/{step:02d}-{job.__name__}/_rejected"))
        now = keep(now, change.tables, written, f"{step:02d}-{job.__name__}")
    now = keep(now, settle_accounts(now, moment.accounts), ["users"], "accounts")
    after = mark_ordered(add_orders(now, sold.orders, sold.lines), sold.ordered).replace(cart=sold.cart)
    keep(now, after, ["shop_orders", "order_items", "custom_requests", "cart"], "checkouts")
    persist_table(sold.claims, "", f"{staging}/claims")
    return Applied(paths, f"{staging}/claims", reduce(DataFrame.unionByName, refused))


def run_command_stream(spark: SparkSession, source: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> str:
    """Apply the whole available log as a stream and stop; restartable from ``out``."""
    out = out or new_run_dir(spark, "command_stream")
    store = f"{out}/snapshots"
    if not published_versions(spark, store):
        start = load_tables(spark, source)
        publish_snapshot(start.replace(commands=spark.createDataFrame([], COMMANDS)),
                         store=store, version="v000000000000000-start",
                         meta={"last_seq": -1, "batch_id": -1})

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        versions = published_versions(spark, store)
        meta = snapshot_meta(spark, store, versions[-1])
        if meta.get("batch_id", -1) >= batch_id:
            return  # this micro-batch was published before a restart
        last_seq = int(meta["last_seq"])
        current = read_snapshot(spark, store, versions[-1])
        cmds = batch_df.filter(F.col("seq") > last_seq)
        # a fresh folder per attempt: a retried batch never touches an earlier attempt's files
        staged = f"{out}/staging/batch-{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        cmds.write.mode("errorifexists").parquet(f"{staged}/commands")
        cmds = spark.read.schema(COMMANDS).parquet(f"{staged}/commands")
        top = cmds.agg(F.max("seq")).first()[0]
        if top is None:
            return
        claims = spark.read.schema(CLAIMS).parquet(meta["claims"]) if "claims" in meta else None
        done = apply_batch(current, cmds, f"{staged}/steps", claims)
        done.rejected.write.mode("errorifexists").parquet(f"{staged}/rejected")
        # versions sort by batch; an attempt that died before its marker is never read
        publish_files(spark, store, f"v{batch_id + 1:015d}-{uuid.uuid4().hex[:12]}",
                      table_files(store, versions[-1], meta) | done.paths,
                      {"last_seq": max(int(top), last_seq), "batch_id": batch_id, "claims": done.claims})

    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.schema(COMMANDS).parquet(stream_path(source, "commands"))
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def stream_summary(spark: SparkSession, out: str) -> DataFrame:
    """Row count of every snapshot table in the newest version, and the last seq applied."""
    store = f"{out}/snapshots"
    versions = published_versions(spark, store)
    meta = snapshot_meta(spark, store, versions[-1])
    t = read_snapshot(spark, store, versions[-1])
    rows = [(name, t[name].count()) for name in ALL_TABLES if name != "commands"]
    return spark.createDataFrame(rows, "table_name string, row_count bigint").withColumn(
        "last_seq", F.lit(int(meta["last_seq"])).cast("long"))
