"""The trained labellers keep what they should on examples they have not seen."""

import itertools
import random
import time

import numpy as np
import pytest

from handloom.llm.line_quality import (LineField, fit_line_field, keep_content, line_features,
                                       measure_documents, repeated_words)
from handloom.llm.main_text import (extract_main_text, labelled_page, page_blocks,
                                    trained_network)


def test_unseen_pages_are_labelled_right():
    pick, right, blocks = random.Random(12345), 0, 0
    for _ in range(150):
        rows, truth = labelled_page(pick)
        chances = trained_network().chances(rows[None], np.ones((1, len(rows)), bool))[0]
        right, blocks = right + ((chances > 0.5) == truth).sum(), blocks + len(truth)
    assert right / blocks > 0.98


def test_main_text_of_odd_pages(spark):
    # Made-up pages: one whole, one cut short, one without text, one null.
    article = ("<nav><ul><li><a href=/x>Home</a></ul></nav><article><h1>A&amp;B</h1><p>One <b>two<br>"
               "three.<p>Four\n five, six seven eight.</article><footer>&copy; all rights</footer>")
    pages = spark.createDataFrame([(1, "u", article), (2, None, article[:-60]), (3, "", "<script>x"),
                                   (4, "", None)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found[1] == "A&B\nOne two three.\nFour five, six seven eight."
    assert found[2].startswith("A&B\nOne two three.")
    assert found[3] == found[4] == ""


@pytest.mark.parametrize("broken", ["<b ", "<b", "< ", "</p", '<a "', "<!"])
def test_long_broken_markup_is_read_in_one_pass(broken):
    start = time.process_time()
    blocks = page_blocks("<p>Start</p>" + broken * (10**6 // len(broken)))
    assert blocks[0][1] == "Start" and time.process_time() - start < 5


def test_repeated_words_match_a_plain_count():
    pick = random.Random(2)
    for _ in range(200):
        words = [bytes([pick.choice(b"abc")]) for _ in range(pick.randrange(30))]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert repeated_words(words) == len(inside)


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    return read("documents"), read("labels")


def test_quality_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    field = fit_line_field(docs.filter("doc_id % 2 = 0"), labels)
    found = measure_documents(docs.filter("doc_id % 2 = 1"), field).join(labels, "doc_id").filter(
        "not base_failed").toPandas()
    assert found[found.quality == 1].kept.mean() > 0.98
    assert found[found.quality == 0].kept.mean() < 0.3


def test_late_lines_are_learned_and_labellings_are_the_best(spark):
    # Made-up texts that differ only after their first 200 lines.
    start = "\n".join(f"plain words of line {i}" for i in range(200))
    late = {1: "more plain words here", 0: "$$$ !!! ### %%%"}
    docs = spark.createDataFrame(
        [(i, start + "".join(f"\n{late[i % 2]} {i} {k}" for k in range(300))) for i in range(20)],
        "doc_id long, text string")
    field = fit_line_field(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality"))
    lines = [[f"{late[q]} 7 {k}" for k in range(9)] for q in (0, 1)]
    assert [field.labels(line_features(x)[0]).mean() for x in lines] == [0, 1]
    # Viterbi decoding against all labellings of short texts.
    rng = np.random.default_rng(4)
    for n in range(1, 9):
        rows, random_field = rng.normal(size=(n, 8)), LineField(rng.normal(size=(8, 2)), rng.normal(size=(2, 2)))
        scores = rows @ random_field.weights
        best = max(itertools.product((0, 1), repeat=n), key=lambda path: sum(
            scores[i, y] for i, y in enumerate(path)) + sum(
            random_field.moves[a, b] for a, b in itertools.pairwise(path)))
        assert tuple(random_field.labels(rows)) == best


def test_no_labels_keep_all_that_pass_the_fixed_rules(spark, labelled):
    field = fit_line_field(*(df.limit(0) for df in labelled))
    long_text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, long_text, 5)],
                                 "doc_id long, text string, kept int")
    assert [tuple(r) for r in keep_content(docs, field).collect()] == [(3, long_text, 5)]
