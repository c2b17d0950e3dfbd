"""The order of the mix outlives its files."""

import corpus_pipeline


def test_token_ids_keep_their_place_in_the_mix(spark, tmp_path):
    # Later files are larger, so they are read first; two tasks write several.
    rows = [(i * 7 % 100, "word " * (1 + i)) for i in range(100)]
    path = str(tmp_path / "mix")
    parts = [rows[:3], rows[3:40], rows[40:]]
    dealt = spark.sparkContext.parallelize(parts, 3).flatMap(lambda part: part)
    spark.createDataFrame(dealt, "doc_id long, text string").write.option(
        "maxRecordsPerFile", 20).parquet(path)
    mix = spark.read.parquet(path)
    assert [r["doc_id"] for r in mix.collect()] != [i for i, _ in rows]
    found = corpus_pipeline.encode(spark, mix, "").orderBy("place").collect()
    assert [(r["place"], r["doc_id"]) for r in found] == [(k, i) for k, (i, _) in enumerate(rows)]
    assert all(r["ids"] for r in found)
