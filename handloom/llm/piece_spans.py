"""SentencePiece encoding that knows where in the original text each piece came from.

A text is normalised by the model's own rules: at each place the longest prefix
found in the compiled character map is replaced, white space is folded and
written as a visible mark.  Every normalised byte remembers its source, so each
piece has a byte span in the UTF-8 of the original text, whatever the map changed.
The normalised text is cut into pieces by the model; decoding gives the text back.

Defined results: a null or empty text has no pieces but the end id; the end id's
span is empty and lies at the end; the bytes of a character outside the vocabulary
share the character's source; strings of control pieces are ordinary text; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from .common import bound_batches

MARK = "▁"
#: Longer texts are given to the model in parts of about so many characters.
PART_CHARS = 1 << 16


class CharacterMap:
    """A model's compiled map: a double-array trie of byte strings and what each turns into.

    The map is stored as the trie's size in bytes, its 32-bit units, and the
    replacements, each ended by a zero byte.  A unit holds the label that leads
    to it in its low byte, whether a value follows in bit 8, and the distance to
    its children from bit 10 on, counted in 256s where bit 9 is set.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.targets = compiled[4 + size:]
        first = [b for b in range(1, 256) if self.units and self.step(0, b) is not None]
        self.starts = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in first) + b"]"
                                 if first else b"(?!)")

    def children(self, at: int) -> int:
        unit = self.units[at]
        return at ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))

    def step(self, at: int, label: int) -> int | None:
        to = self.children(at) ^ label
        return to if to < len(self.units) and self.units[to] & 0x800000FF == label else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Where the longest known prefix of ``text[start:]`` ends (``start`` if none), and its target."""
        at, end, target = 0, start, b""
        for i in range(start, len(text) if self.units else start):
            at = self.step(at, text[i])
            if at is None:
                break
            if self.units[at] >> 8 & 1:
                value = self.units[self.children(at)] & 0x7FFFFFFF
                end, target = i + 1, self.targets[value:self.targets.index(0, value)]
        return end, target


class PieceEncoder:
    """Normalises and encodes texts by one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must write unknown characters as bytes and mark spaces in front")
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap or bytes(4))
        # Texts come normalised, so the processor must leave them as they are.
        normal = sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False,
            escape_whitespaces=self.rules.escape_whitespaces)
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain.normalizer_spec.CopyFrom(normal)
        self.processor = SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.decode = SentencePieceProcessor(model_proto=model).decode
        self.sizes = np.array([1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else
                               len(p.piece.encode()) for p in proto.pieces])
        # A text may be cut before a mark where no piece has one after another character.
        self.cut = re.compile(f"(?<=[^{MARK}]){MARK}")
        self.whole = any(self.cut.search(p.piece) for p in proto.pieces)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source of each of its bytes and of its end."""
        parts, sources, done = [], [], 0
        for found in self.map.starts.finditer(text):
            at = found.start()
            if at < done:
                continue
            end, target = self.map.longest(text, at)
            if end > at:
                parts += text[done:at], target
                sources += np.arange(done, at), np.full(len(target), at)
                done = end
        given, text = text, b"".join([*parts, text[done:]])
        source = np.concatenate([*sources, np.arange(done, len(given) + 1)])
        tidy, mark = self.rules.remove_extra_whitespaces, b" "
        if tidy:
            space = np.frombuffer(text, np.uint8) == 32
            keep = ~space | ~np.append(True, space)[:-1]
            text = np.frombuffer(text, np.uint8)[keep].tobytes()
            source = source[np.append(keep, True)]
        begin = self.margin(given) if tidy else 0
        if self.rules.add_dummy_prefix and begin < len(given):
            text, source = b" " + text, np.insert(source, 0, begin)
        if self.rules.escape_whitespaces:
            mark, space = MARK.encode(), np.frombuffer(text, np.uint8) == 32
            source = np.repeat(source, np.append(np.where(space, 3, 1), 1))
            text = text.replace(b" ", mark)
        stop = len(text)
        while tidy and text.endswith(mark, 0, stop):
            stop -= len(mark)
        return text[:stop], source[:stop + 1]

    def margin(self, text: bytes) -> int:
        """How many bytes turn into spaces before anything else."""
        at = 0
        while at < len(text):
            end, target = self.map.longest(text, at)
            if (target if end > at else text[at:at + 1]) != b" ":
                break
            at = max(end, at + 1)
        return at

    def parts(self, text: str) -> list[str]:
        if self.whole or len(text) <= PART_CHARS:
            return [text]
        ends = [0]
        while found := self.cut.search(text, ends[-1] + PART_CHARS):
            ends.append(found.start())
        return [text[a:b] for a, b in zip(ends, [*ends[1:], len(text)], strict=True)]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, and the source of each piece's start and of the text's end."""
        normal, source = self.normalise(text)
        ids = np.array([i for part in self.processor.encode(
            self.parts(normal.decode()), num_threads=1) for i in part], np.int32)
        return ids, source[np.concatenate([[0], np.cumsum(self.sizes[ids])])]


@lru_cache(1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder serves all tasks of a worker."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """doc_id, ids, and the first and last byte offsets (exclusive) of each id in the original text."""
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        last = [encoder.processor.eos_id()] if end else []
        for batch in batches:
            ids, starts, stops, sizes = [], [], [], [0]
            for text in batch["text"].cast(pa.binary()):
                found, places = encoder.encode(text.as_py())
                ids += found, last
                starts += places[:-1], places[-1:] if end else last
                stops += places[1:], places[-1:] if end else last
                sizes.append(len(found) + len(last))
            offsets = pa.array(np.cumsum(sizes), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(
                np.concatenate([[], *v]).astype(np.int32))) for v in (ids, starts, stops)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists],
                                             ["doc_id", "ids", "starts", "ends"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = texts.select("doc_id").schema
    for name in ("ids", "starts", "ends"):
        schema = schema.add(name, ArrayType(IntegerType()))
    return texts.mapInArrow(encode, schema)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that ids stand for; control ids leave nothing."""
    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        read = piece_encoder(model).decode
        return pd.Series([read(one.tolist()) for one in lists], dtype=object)

    return decode(ids)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, a digest of the ids, and one of the text they decode to."""
    return encode_pieces(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"))
