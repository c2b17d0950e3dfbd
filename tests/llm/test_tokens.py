"""Token ids equal those of the public libraries, and read back exactly."""

import hashlib
import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from handloom.llm.byte_pairs import encode_words, load_ranks, merge_bytes, token_digests
from handloom.llm.fingerprints import RADIUS, fingerprint_texts, near_fingerprints
from handloom.llm.token_files import (encode_texts, piece_coder, piece_encoder, read_tokens,
                                      token_index, write_tokens)

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Made-up texts with control strings, odd spaces, long runs and characters outside the basic plane.
TEXTS = [None, "", " ", "It's  we'll\n\n x", "<|endoftext|> a<|endoftext|>b", "é𝄞ñ ünïcode 123,456",
         "a" * 5000, "ab " * 9000, "x y z　\u0085q", "!!!###$$$ \t \r\n end  "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i, t) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string").withColumn("ids", F.lit("clash"))


def test_byte_pairs(spark, docs, folder):
    ranks = load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = ["a", " hello", "thanedble", "aaaaaaaaaaaaaaa", "𝄞é", "\n\n", "###$$$***"]
    for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), ranks).collect():
        assert r["ids"] == plain.encode_ordinary(r["word"]) == merge_bytes(r["word"].encode(), ranks)
    for r in token_digests(docs, ranks).collect():
        text = TEXTS[r["doc_id"] // 3] or ""
        ids = plain.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_files(spark, docs, folder, tmp_path):
    name, path, start = f"{folder}/word_bpe_49k.json", str(tmp_path / "tokens"), 0
    write_tokens(docs.repartition(4), path, name, 2)
    found = token_index(read_tokens(spark, path)).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS)
    for r, text in zip(found, TEXTS, strict=True):
        ids = [*Tokenizer.from_file(name).encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_rows_without_an_id_and_repeated_rows_have_their_own_ids(spark, folder, tmp_path):
    docs = spark.createDataFrame([(None, "x"), (4, "one two"), (4, "one two"), (4, None)],
                                 "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "tokens"), f"{folder}/word_bpe_49k.json", 2)
    found = token_index(read_tokens(spark, str(tmp_path / "tokens"))).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, 4, 4, 4]
    assert sorted(r["n_tokens"] for r in found) == [1, 2, 3, 3]
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(4)]


def test_words_are_encoded_as_the_library_does(folder):
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as f:
        spec = f.read()
    plain, encode, pick = Tokenizer.from_str(spec), piece_encoder(spec), random.Random(8)
    # Every character up to the end of the Chinese block, between letters and digits.
    texts = [f"A{chr(c)}b{chr(c)}{chr(c)}1" for c in range(0x9FFF)]
    # Made-up words: runs of few letters, apostrophes and signs, which merge in many ways.
    texts += ["".join(pick.choices(letters, k=pick.randrange(1, 40)))
              for letters in ("ab", "aeinrst", "THEing'sdm", "éèñßÀo", "<|endoftext|>", "a0 .,-_!?#", "=-")
              for _ in range(3000)]
    for text, right in zip(texts, plain.encode_batch(texts, add_special_tokens=False), strict=True):
        assert list(memoryview(encode(text)).cast("i")) == right.ids, text


def test_a_batch_encodes_each_distinct_piece_once(folder):
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as f:
        spec = f.read()
    plain, code, asked = Tokenizer.from_str(spec), piece_coder(spec), []

    def counted(pieces):
        asked.extend(pieces)
        return code(pieces)

    for texts in (["one two, one", "", " two,\n\tone ", "two, <|endoftext|>x one"], ["", " "], []):
        asked.clear()
        ids, ends = encode_texts(pa.array(texts, pa.string()), counted)
        assert len(asked) == len(set(asked)) and set(asked) - {""} == set(" ".join(texts).split())
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [
            plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_fingerprints_and_their_search(spark):
    texts = [None, "", "one", "a b c", "a b c"] + [" ".join(f"w{i * k}" for i in range(99)) for k in range(9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits = {r["doc_id"]: r["bits"] for r in fingerprint_texts(rows).collect()}
    assert bits[0] == bits[1] == 0 and bits[3] == bits[4] and len(set(bits.values())) == 12
    # Every pair within the radius is found, and no other.
    flips = [0, 1, 7, 0x8000000000000001, 0xFFFF, 0x0101010000000000, 0x0007000700070003, -1]
    values = [v - (1 << 64) if v >> 63 == 1 else v for v in flips]
    df = spark.createDataFrame([(v,) for v in values], "bits long")
    for radius in (3, RADIUS):
        near = {(r["query"], r["found"]) for r in near_fingerprints(df, df, radius).collect()}
        assert near == {(a, b) for a in values for b in values
                        if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}


def test_near_copies_have_close_fingerprints(spark):
    # Made-up texts of random words; each has a copy with some of its words replaced.
    rng, texts = random.Random(5), []
    for _ in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(300)]
        copy = list(words)
        for at in rng.sample(range(300), 6):
            copy[at] = "new"
        texts += [words, copy]
    shingles = [{tuple(w[i:i + 5]) for i in range(296)} for w in texts]
    alike = {(i, i + 1) for i in range(0, 120, 2)
             if len(shingles[i] & shingles[i + 1]) >= 0.8 * len(shingles[i] | shingles[i + 1])}
    prints = fingerprint_texts(spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")).cache()
    bits = {r["doc_id"]: r["bits"] for r in prints.collect()}
    near = {(r["query"], r["found"]) for r in near_fingerprints(prints, prints).collect()}
    assert near == {(a, b) for a in bits.values() for b in bits.values()
                    if ((a ^ b) & (1 << 64) - 1).bit_count() <= RADIUS}
    assert len(alike) > 20 and all((bits[i], bits[j]) in near for i, j in alike)
