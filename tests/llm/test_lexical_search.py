"""The search ranks as a plain loop over all documents does, also on odd rows and in narrow tiles."""

import math
import random
import re
from collections import Counter

import pytest

from handloom.llm import lexical_search
from handloom.llm.lexical_search import search_documents


def plain_ranking(docs, items, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: [t.translate(lower) for t in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counted = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, all_terms = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for (i, counts), n in zip(counted, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * (50 + 50 * n * n_docs // all_terms)))
                        for t in wanted if t in counts)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        found += [(item, rank, None if none else i, -score)
                  for rank, (score, none, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    words = ["Ape", "bee", "CAT", "dog", "Ñandú", "eel9", "9", "été", "x_y", "fox"]
    docs = [(i, " ".join(rng.choices(words, range(10, 0, -1), k=rng.randrange(40)))) for i in range(300)]
    # Odd rows: nulls, no terms, repeated rows, no id, a very long text.
    docs += [(7, None), (8, ""), (9, "?!"), (5, "ape ape"), (5, "ape ape"), (None, "ape ape"),
             (301, "bee, " * 100_000), (302, "ape ape")]
    items = [(1, "ape, APE bee!"), (2, "ñandú Ñandú"), (3, None), (4, "zebra"), (5, "cat"), (5, "dog"),
             (5, "dog"), (None, "fox x y"), (6, " ".join(words))]
    return docs, items, spark.createDataFrame(
        [(i, t, 1) for i, t in docs], "doc_id long, text string, score int"), spark.createDataFrame(
        items, "item_id long, text string")


@pytest.mark.parametrize("tile", [512, 7])
def test_ranks_equal_a_plain_loop(tables, monkeypatch, tile):
    docs, items, documents, queries = tables
    # Tasks import the module anew, so the sizes travel with the weights' limits instead.
    monkeypatch.setattr(lexical_search, "PASS_PAIRS", 5 if tile == 7 else 1000)
    found = {tuple(r) for r in search_documents(documents, queries, 20).collect()}
    assert found == set(plain_ranking(docs, items, 20))


def test_empty_tables_find_nothing(tables):
    _, _, documents, queries = tables
    assert search_documents(documents.limit(0), queries).count() == 0
    assert search_documents(documents, queries.limit(0)).count() == 0
