"""Ranking within groups that stays balanced when one group is huge.

Listings number rows 1, 2, ... within a seller, a buyer or a product.  A
plain ``row_number()`` window sends each group to one task, so a seller
holding a third of all lines would make one straggler task hold a third of
the data.  :func:`rank_within` instead range-partitions on the group *and*
the sort key, which splits a hot group over many tasks, numbers rows inside
each task, and adds the count of the group's rows in the tasks before it.
Partition numbers are only meaningful for one execution of a plan, so the
positioned rows are written to the checkpoint folder first, and both the rows
and the counts are read from there.

Top-k lists (``k`` small) use :func:`top_k`: a ``row_number() <= k`` filter
that Spark plans with a partial per-task group limit before the shuffle, so
a hot group sends only ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: About so many rows are grouped or sorted by one task where :func:`spread` deals them.
TASK_ROWS = 500_000


def _as_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _in_positions(df: DataFrame, sort_cols: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` dealt over tasks by range and sorted, with each row's task and position.

    Range boundaries and merged partitions differ from one execution to the
    next, so one execution is kept and everything after reads it.
    """
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    return cut_lineage(ranged.sortWithinPartitions(*sort_cols)
                       .withColumn("_rk_part", F.spark_partition_id())
                       .withColumn("_rk_pos", F.monotonically_increasing_id()))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "rank",
                partitions: int | None = None, rank_type: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group, following ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column) so the numbering is repeatable.  With no keys the whole frame is
    ranked, still without funnelling it through one task.  ``rank_type`` is
    ``long`` where a group may pass two billion rows.
    """
    keys = list(keys)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + _as_cols(order)
    positioned = _in_positions(df, sort_cols, partitions)
    # One row per (task, group): where the group starts in the task and how
    # many of its rows the task holds.  Small: at most groups + tasks rows.
    spans = (positioned.groupBy("_rk_part", *keys)
             .agg(F.min("_rk_pos").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")))
    before = Window.partitionBy(*keys).orderBy("_rk_part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
    spans = spans.select(*[F.col(k).alias(f"_rk_key_{i}") for i, k in enumerate(keys)],
                         F.col("_rk_part").alias("_rk_part2"), "_rk_first", "_rk_before")
    cond = [positioned["_rk_part"] == spans["_rk_part2"]]
    cond += [positioned[k].eqNullSafe(spans[f"_rk_key_{i}"]) for i, k in enumerate(keys)]
    joined = positioned.join(spans, cond, "inner")
    ranked = joined.withColumn(
        name, (F.col("_rk_pos") - F.col("_rk_first") + F.col("_rk_before") + 1).cast(rank_type))
    return ranked.drop("_rk_part", "_rk_pos", "_rk_part2", "_rk_first", "_rk_before",
                       *[f"_rk_key_{i}" for i in range(len(keys))])


def running(df: DataFrame, keys: Sequence[str], order: Sequence, sums: Mapping[str, Column] = {},
            lasts: Mapping[str, Column] = {}) -> DataFrame:
    """Add running sums and latest values within each ``keys`` group, following ``order``.

    ``sums`` and ``lasts`` map new column names to expressions.  A row's own
    value counts; NULLs are passed over.  Like :func:`rank_within` this splits a
    large group over many tasks: each task adds what the tasks before it end with.
    """
    keys, names = list(keys), [*sums, *lasts]
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + _as_cols(order)
    given = df.select("*", *[c.alias(f"_own_{n}") for n, c in {**sums, **lasts}.items()])
    positioned = _in_positions(given, sort_cols)
    total = {n: F.sum(f"_own_{n}") if n in sums else
             F.max_by(f"_own_{n}", F.when(F.col(f"_own_{n}").isNotNull(), F.col("_rk_pos")))
             for n in names}
    spans = positioned.groupBy("_rk_part", *keys).agg(*[c.alias(n) for n, c in total.items()])
    before = Window.partitionBy(*keys).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("_rk_part", *keys).orderBy("_rk_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)

    def along(name: str, column: str, window: Window) -> Column:
        return (F.sum(column) if name in sums else F.last(column, ignorenulls=True)).over(window)

    spans = spans.select(F.col("_rk_part").alias("_sp_part"),
                         *[F.col(k).alias(f"_sp_key_{i}") for i, k in enumerate(keys)],
                         *[along(n, n, before).alias(f"_sp_{n}") for n in names])
    cond = [F.col("_rk_part") == F.col("_sp_part")]
    cond += [F.col(k).eqNullSafe(F.col(f"_sp_key_{i}")) for i, k in enumerate(keys)]
    here = positioned.select("*", *[along(n, f"_own_{n}", upto).alias(f"_here_{n}") for n in names])

    def whole(name: str) -> Column:
        mine, earlier = F.col(f"_here_{name}"), F.col(f"_sp_{name}")
        if name in sums:
            return F.coalesce(mine, F.lit(0)) + F.coalesce(earlier, F.lit(0))
        return F.coalesce(mine, earlier)

    return here.join(spans, cond).select(*df.columns, *[whole(n).alias(n) for n in names])


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence, k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def first_k(df: DataFrame, order: Sequence, k: int, name: str = "rank") -> DataFrame:
    """The global first ``k`` rows by ``order``, numbered 1..k (a sorted limit)."""
    cols = _as_cols(order)
    limited = df.orderBy(*cols).limit(k)
    w = Window.orderBy(*cols)
    return limited.withColumn(name, F.row_number().over(w))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` over as many tasks as its ``rows`` rows need.

    Adaptive execution sizes tasks by the bytes they read, so where few bytes become
    many rows, as in joins and pairings, what a task holds would grow with the input.
    """
    return df.repartition(1 + int(rows) // TASK_ROWS, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the files.

    Used where a small intermediate feeds several plans (ranking samples,
    several output tables): it is computed once, and a lost executor costs a
    re-read rather than a recomputation of the whole chain.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the join to Spark.

    The count stops at ``max_rows + 1`` rows, so checking a large table
    costs no more than reading that many rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
