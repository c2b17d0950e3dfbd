"""The skew-safe ranking agrees with a plain row_number on a skewed frame."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from handloom.plans.ranking import rank_within, top_k


def test_rank_within_matches_row_number_under_skew(spark):
    # one hot group holds most rows; a NULL group and small groups too
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.col("id") % 13).cast("long").alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    got = rank_within(df, ["g"], [F.col("v").desc(), F.col("id")], partitions=16)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    want = df.withColumn("rank", F.row_number().over(w))
    diff = got.select("id", "rank").exceptAll(want.select("id", "rank"))
    assert diff.count() == 0
    assert got.count() == 5000


def test_rank_without_groups(spark):
    df = spark.range(0, 300).select((F.col("id") * 37 % 300).alias("v"))
    got = rank_within(df, [], [F.col("v")], partitions=7)
    assert got.filter(F.col("rank") != F.col("v") + 1).count() == 0


def test_top_k(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 9), (2, 1), (None, 4)], "g int, v int")
    got = sorted((tuple(r) for r in top_k(df, ["g"], [F.col("v")], 2).collect()),
                 key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == [(None, 4, 1), (1, 3, 1), (1, 5, 2), (2, 1, 1)]


def test_every_column_of_every_row_survives_partition_merging(spark, tmp_path):
    """Wide rows over many files, with partition merging on and off, written out and read back."""
    source = str(tmp_path / "source")
    spark.range(0, 20000).select(
        "id", (F.col("id") % 7).alias("g"), F.sha2(F.col("id").cast("string"), 512).alias("wide"),
        (F.col("id") * 7919 % 20011).alias("v")).repartition(23).write.parquet(source)
    w = Window.partitionBy("g").orderBy("v")
    df = spark.read.parquet(source)
    want = df.withColumn("rank", F.row_number().over(w))
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = {key: spark.conf.get(key) for key in (advisory, merging)}
    try:
        spark.conf.set(advisory, "64k")
        for on in ("true", "false"):
            spark.conf.set(merging, on)
            out = str(tmp_path / f"ranked-{on}")
            rank_within(df, ["g"], ["v"]).write.parquet(out)
            got = spark.read.parquet(out)
            assert got.count() == 20000
            assert got.exceptAll(want.select(got.columns)).count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
