"""The mix keeps every source within one block of its target and loses no document."""

from pyspark.sql import functions as F

from handloom.llm.mixing import cycle_schedule, in_mixed_order, mix_sources, source_quotas


def test_one_cycle_deviates_by_less_than_a_block(spark):
    sizes = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), (None, 1)],
                                  "source string, size long")
    quotas = source_quotas(sizes, {"a": 0.5, "b": 0.3, "c": 0.19}, resolution=100)
    rows = cycle_schedule(quotas).orderBy("slot").collect()
    cycle = rows[0]["cycle"]
    assert [r["slot"] for r in rows] == list(range(cycle))
    share = {r["source"]: r["quota"] / cycle for r in rows}
    given = dict.fromkeys(share, 0)
    for t, r in enumerate(rows, 1):
        given[r["source"]] += 1
        assert all(abs(given[s] - w * t) < 1 for s, w in share.items())


def test_every_document_has_one_place(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 17 == 0, None)
        .otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 11 != 0, F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")))
        .alias("text"), F.lit(1).alias("slot"), F.lit(2).alias("place"))
    mixed = mix_sources(docs, block_chars=500, resolution=50)
    assert mixed.count() == 3000 and mixed.select("doc_id").distinct().count() == 3000
    # Blocks of a source come in order and hold about the same amount of text.
    blocks = mixed.join(docs.select("doc_id", F.length("text").alias("n")), "doc_id").groupBy(
        "source", "block").agg(F.countDistinct("slot").alias("slots"), F.sum("n").alias("n"))
    assert blocks.filter("slots > 1 or n > 600").count() == 0
    ordered = in_mixed_order(docs, block_chars=500)
    assert ordered.columns == docs.columns
    assert ordered.exceptAll(docs).count() == 0 and ordered.count() == 3000


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "y"), (1, "a", "z"), (1, "a", "z"),
                                  (2, None, None)], "doc_id long, source string, text string")
    ordered = in_mixed_order(docs)
    assert ordered.count() == 5 and ordered.exceptAll(docs).count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs).count() == 0
