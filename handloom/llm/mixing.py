"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks of about equal text.  With target
weight w, the i-th block (from 1) of a source may take no slot before
floor((i - 1) / w) and must have one before ceil(i / w).  Giving each slot to
the released block with the earliest deadline keeps every source within less
than one block of its target at every point of the mix.  Weights are rounded
to quotas of one cycle of slots, so the schedule of a single cycle serves all
blocks; it is a small table whose size is the number of slots in a cycle.

A source that runs out of blocks leaves its later slots unused; every
document is in the mix exactly once.

Defined results: documents without a source form a source of their own; a null
text counts as empty; the order within a source is a fixed pseudo-random one;
an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 65_536
RESOLUTION = 1000
TEMPERATURE = 0.7


def source_quotas(sizes: DataFrame, weights: Mapping[str, float] | None = None,
                  resolution: int = RESOLUTION) -> DataFrame:
    """source and its quota of slots in a cycle of about ``resolution`` slots, at least one.

    Without ``weights`` the share of a source is its size to the power
    TEMPERATURE, which lifts small sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"))
    if weights is None:
        wish = F.pow(F.greatest("total", F.lit(1)), F.lit(TEMPERATURE))
    elif weights:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        wish = F.coalesce(table[F.col("source")].cast("double"), F.lit(0.0))
    else:
        wish = F.lit(1.0)
    wished = totals.select("source", wish.alias("wish"))
    whole = wished.agg(F.sum("wish").alias("whole"))
    share = F.coalesce(F.try_divide(F.col("wish"), F.col("whole")), F.lit(0.0))
    return wished.crossJoin(F.broadcast(whole)).select(
        "source", F.greatest(F.lit(1), F.round(share * resolution)).cast("int").alias("quota"))


def cycle_schedule(quotas: DataFrame) -> DataFrame:
    """source, nth (from 0), quota, slot and cycle: the earliest-deadline-first order of one cycle.

    One row folds over the slots; its size is bounded by the cycle, never by the data.
    """
    one = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("sources"),
                     F.sum("quota").cast("int").alias("cycle")).filter("cycle > 0")

    def first_due(given: Column, slot: Column) -> Column:
        """The position of the released source whose next block has the earliest deadline."""
        def due(s: Column, i: Column) -> Column:
            n = F.get(given, i)
            released = F.floor(n * F.col("cycle") / s["quota"]) <= slot
            deadline = F.ceil((n + 1) * F.col("cycle") / s["quota"])
            return F.when(released & (n < s["quota"]), F.struct(deadline.alias("deadline"),
                                                                i.alias("at")))
        return F.array_min(F.transform("sources", due))["at"]

    def step(state: Column, slot: Column) -> Column:
        at = first_due(state["given"], slot)
        # A one-element array names the choice, so that it is made once a slot.
        return F.transform(F.array(at), lambda a: F.struct(
            F.transform(state["given"], lambda n, i: n + (i == a).cast("int")).alias("given"),
            F.concat(state["order"], F.array(F.struct(
                a.alias("at"), F.get(state["given"], a).alias("nth")))).alias("order")))[0]

    start = F.struct(F.transform("sources", lambda s: F.lit(0)).alias("given"),
                     F.array().cast("array<struct<at:int,nth:int>>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0), F.col("cycle") - 1), start, step,
                        lambda state: state["order"])
    slots = one.select("sources", "cycle", F.posexplode(order).alias("slot", "pick"))
    source = F.get("sources", F.col("pick.at"))
    return slots.select(source["source"].alias("source"), F.col("pick.nth").alias("nth"),
                        source["quota"].alias("quota"), "slot", "cycle")


def source_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """doc_id, source, size, place (order within the source), block (from 0) and any ``_row``.

    A source is split over about the square root of its documents' number of
    buckets by a hash of doc_id; running sums within buckets and over bucket
    totals give each document its offset, so a large source is no single task.
    """
    carried = [c for c in docs.columns if c == "_row"]
    # Rows without an id are dealt by their text.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    rows = docs.select(
        "doc_id", *carried, F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key).alias("place"))
    buckets = max(1, int(docs.count() ** 0.5))
    rows = rows.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total")).select(
        "source", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(inside)).join(
        totals, ["source", "bucket"])
    start = F.col("offset") + F.col("upto") - F.col("size")
    return placed.select("doc_id", *carried, "source", "size", "bucket", "place",
                         F.floor(start / block_chars).alias("block"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                block_chars: int = BLOCK_CHARS, resolution: int = RESOLUTION) -> DataFrame:
    """Each document's place in the mix: doc_id, source, block, slot, target_weight, bucket, place.

    The mix is the order by slot, then bucket, place and doc_id.  A column ``_row`` of
    ``docs`` is carried along.
    """
    keyed = None if weights is None else {f"={name}": w for name, w in weights.items()}
    blocks = source_blocks(docs, block_chars)
    schedule = cycle_schedule(source_quotas(blocks, keyed, resolution))
    turn = schedule.groupBy("source").agg(
        F.first("quota").alias("quota"), F.first("cycle").alias("cycle"),
        F.sort_array(F.collect_list(F.struct("nth", "slot"))).alias("slots"))
    # One row a source, and no more slots in all than a cycle has.
    mixed = blocks.join(F.broadcast(turn), "source")
    slot = F.floor(F.col("block") / F.col("quota")) * F.col("cycle") + F.get(
        F.col("slots.slot"), (F.col("block") % F.col("quota")).cast("int"))
    return mixed.select(
        "doc_id", *[c for c in docs.columns if c == "_row"], F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)).alias("source"),
        "block", slot.alias("slot"),
        (F.col("quota") / F.col("cycle")).alias("target_weight"), "bucket", "place")


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` itself, its rows sorted into the mix; no row and no column is lost."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    return mix_sources(rows, **options).orderBy(
        "slot", "bucket", "place", "doc_id").select("_row.*")


def with_place(docs: DataFrame) -> DataFrame:
    """``docs``, read from the files of a written mix, with each row's ``place`` in it (from 0).

    Spark reads large files first, so the order of the rows is lost on reading.  It
    follows from the number of the task that wrote a file, that of the file within
    the task, and the row's position in the file.
    """
    file = F.col("_metadata.file_name")
    number = [F.regexp_extract(file, r"^part-(\d+).*-c(\d+)", i).cast("long") for i in (1, 2)]
    counts = docs.groupBy(F.struct(*number).alias("number"), file.alias("_file")).count()
    starts, start = [], 0
    for row in sorted(counts.collect(), key=lambda r: r["number"]):
        starts.append((row["_file"], start))
        start += row["count"]
    table = docs.sparkSession.createDataFrame(starts, "_file string, _start long")
    rows = docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return rows.join(F.broadcast(table), "_file").withColumn(
        "place", F.col("_start") + F.col("_row")).drop("_file", "_start", "_row")


def mix_report(docs: DataFrame) -> DataFrame:
    """The whole mix in its order, with each document's block, slot and target weight."""
    return mix_sources(docs).orderBy("slot", "bucket", "place", "doc_id").drop("bucket", "place")
