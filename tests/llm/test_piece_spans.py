"""Pieces equal those of the public library, and their spans lie where they should."""

import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from handloom.llm.piece_spans import PieceEncoder, encode_pieces, piece_digests, read_model

# Made-up texts with odd spaces, control strings, marks, long runs and characters outside the vocabulary.
TEXTS = [None, "", " ", "   two  spaces ", "</s> <s> <0x41> <unk>", "é𝄞ñ ünḯcode 123,456\n\n\tx",
         "▁a ▁", "a" * 70_000, "word, " * 30_000, "x y　z\x00q", "ﬁne ½ Å"]


@pytest.fixture(scope="module")
def model():
    return read_model(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def compiled_map(rules):
    """A character map in the stored form: a trie in which every prefix has 256 places for its children."""
    prefixes = sorted({k[:i] for k in rules for i in range(len(k) + 1)}, key=len)
    units, base, targets = [0] * 256 * (len(prefixes) + 1), {}, b""
    for n, prefix in enumerate(prefixes, 1):
        at = base[prefix[:-1]] ^ prefix[-1] if prefix else 0
        base[prefix] = 256 * n ^ (at & 255)
        units[at] = (at >> 8 ^ n) << 10 | 1 << 9 | (prefix in rules) << 8 | (at and prefix[-1])
        if prefix in rules:
            units[base[prefix]] = 1 << 31 | len(targets)
            targets += rules[prefix] + b"\0"
    blob = b"".join(u.to_bytes(4, "little") for u in units)
    return len(blob).to_bytes(4, "little") + blob + targets


def test_digests_equal_the_library(spark, model):
    plain = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string")
    for r in piece_digests(docs, model).collect():
        ids = plain.encode(TEXTS[r["doc_id"]] or "", add_eos=True)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(plain.decode(ids).encode()).hexdigest()
    assert piece_digests(docs.limit(0), model).count() == 0


def test_spans_cover_the_text(spark, model):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in encode_pieces(docs, model).collect():
        text = (TEXTS[r["doc_id"]] or "").encode()
        assert r["ends"][-1] == r["starts"][-1] == len(text)
        assert r["starts"][0] == 0 and r["starts"][1:] == r["ends"][:-1]
        processor = SentencePieceProcessor(model_proto=model)
        for i, a, b in zip(r["ids"][:200], r["starts"], r["ends"], strict=False):
            if not processor.is_byte(i) and not processor.is_control(i):
                piece = processor.id_to_piece(i)
                assert text[a:b].decode().replace(" ", "▁") in (piece, piece.removeprefix("▁"))


@pytest.mark.parametrize("extra", [False, True])
def test_character_maps_replace_the_longest_prefix(model, extra):
    rules = {k.encode(): v.encode() for k, v in {
        "ﬁ": "fi", "½": "1/2", "a": "b", "ab": "", "abcd": "long", "\t": " ", "é": "e", "Å": "Å"}.items()}
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.precompiled_charsmap = compiled_map(rules)
    proto.normalizer_spec.remove_extra_whitespaces = extra
    changed = proto.SerializeToString()
    plain, encoder = SentencePieceProcessor(model_proto=changed), PieceEncoder(changed)
    for text in [t for t in TEXTS if t] + ["abc abcd abcabcde", " \t ﬁx\t\t½ é ", "\t", "ab"]:
        ids, places = encoder.encode(text.encode())
        assert ids.tolist() == plain.encode(text)
        told = plain.encode(text, return_type="proto").pieces
        spans = zip(ids.tolist(), places.tolist(), places[1:].tolist(), strict=False)
        assert all(plain.is_byte(i) or (p.begin, p.end) == (a, b)
                   for p, (i, a, b) in zip(told, spans, strict=True)), text[:50]
