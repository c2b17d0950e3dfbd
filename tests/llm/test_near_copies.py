"""Groups of near copies agree with a comparison of all pairs."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from handloom.llm import near_copies
from handloom.llm.components import connected_components
from handloom.llm.near_copies import keep_one_of_each_group, near_copy_groups


def all_pairs(texts, words, percent):
    """n_shingles and least linked id by brute force over strings."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    least = {i: i for i in texts}

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    ids = sorted(texts)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                least[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize(("words", "percent", "tile"), [(4, 85, 4_000_000), (5, 80, 3000)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", tile)
    pick, texts = random.Random(3), {}
    for _ in range(60):
        base = [f"w{pick.randrange(4000)}" for _ in range(pick.choice([3, 8, 12, 20, 60, 150, 400]))]
        for _ in range(pick.randrange(1, 9)):
            copy = list(base)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(len(copy))] = f"w{pick.randrange(4000)}"
            texts[len(texts)] = " ".join(copy[pick.randrange(3):])
    texts |= {5000: None, 5001: "", 5002: " \n", 5003: "A b", 5004: "a  B\t", 5005: "é", 5006: "É"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn(
        "key", F.lit("a clashing name")).repartition(6)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_copy_groups(rows, words=words, percent=percent).collect()}
    assert found == all_pairs(texts, words, percent)
    kept = keep_one_of_each_group(rows, words=words, percent=percent)
    assert kept.columns == rows.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in found.values()}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(7, i) for i in range(300, 350)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain + star + [(9, 9)], "a long, b long")).collect()}
    assert found == dict.fromkeys(range(100, 181), 100) | dict.fromkeys([7, *range(300, 350)], 7)


def test_no_documents(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_are_returned_once_each(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text), (3, text), (5, text), (7, "other words"), (None, text)]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in found.collect()) == [
        (-1, -1), (3, 3), (3, 3), (5, 3), (7, 7)]


def test_frequent_shingles_take_little_of_the_driver(spark):
    text = " ".join(map(str, range(50_000)))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").coalesce(1)
    tracemalloc.start()
    try:
        common, counts = near_copies.common_shingles(docs, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(common) == 49_996 and set(counts) == {2}
    assert peak < 100 * len(common)
