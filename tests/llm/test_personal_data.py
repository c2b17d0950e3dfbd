"""Spans of personal data agree with a plain scan; masks leave none of them."""

import re

import pytest
from pyspark.sql import functions as F

from handloom.llm.personal_data import (BASE_KINDS, find_personal_data, mask_personal_data,
                                        personal_data_digests)

# The plain patterns of the four base kinds, without possessive quantifiers or edges.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain_spans(text):
    valid = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in PLAIN.items()
            for m in re.finditer(p, text or "") if valid[k](m[0])]


# Made-up personal data for the test: none of it belongs to anyone.
TEXTS = [
    None, "", "no data", "é𝄞 a.b+c@d-e.example.org. and a@b.c_d@e.f x@y@z.w.q a@b.c.d@e.f %@a.b",
    "1.2.3.4 256.1.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4 99999999999999999999.1.1.1",
    "card 4111 1111-1111 1111, 4111111111111112; 4012888888881881 12 34", "+1 (555) 010-9999. +12 +1+1",
    "+44 20 7946 0958 4111111111111111", "a" * 3000 + "@" + "b" * 1000, "1 " * 5000,
]


def test_base_spans_match_a_plain_scan(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs = docs.withColumn("email", F.lit("a clashing name")).withColumn("spans", F.lit(1))
    base = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
            for r in find_personal_data(docs, BASE_KINDS).collect()}
    assert base == {i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_context_and_checksums_decide_added_kinds(spark):
    # Made-up account number and token; the second account fails its checksum.
    token = "0123456789abcdef" * 2
    docs = spark.createDataFrame([
        (1, "IBAN GB82 WEST 1234 5698 7654 32."), (2, "IBAN GB83 WEST 1234 5698 7654 32."),
        (3, f"token = {token}"), (4, f"checksum {token}"),
        (5, f'TOKEN = "{token.upper()}"')], "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]]
             for r in find_personal_data(docs).collect()}
    assert found == {1: ["iban"], 2: [], 3: ["secret"], 4: [], 5: ["secret"]}


def test_masked_texts_hold_no_base_spans(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn(
        "source", F.lit("s"))
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert len(masked) == len(TEXTS)
    assert masked[0] is None and masked[2] == "no data"
    assert masked[6] == "[PHONE]. +12 +1+1"
    assert all(plain_spans(t) == [] for t in masked.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_over_whole_documents(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    for r in personal_data_digests(docs).collect():
        spans = plain_spans(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in spans) for k in PLAIN]
