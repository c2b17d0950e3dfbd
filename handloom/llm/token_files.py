"""Token ids in Parquet: one row a document, in order of doc_id, its ids as a list.

Ids are dictionary-encoded, which packs a vocabulary of 50,000 into 16 bits;
doc_id, shard, begin and n_tokens are delta-encoded.  Row groups and pages are small
and carry page indexes, so a reader that wants a few documents, or only the
counts, skips the rest.

Defined results: a null text counts as empty; rows without a doc_id come first and
repeated ones each have their own ids; every document ends with the end
id, so an empty one has that id alone; a special token's string in a text is
read as the tokenizers library reads it; other columns are not written.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import bound_batches

FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
CACHED_PIECES = 400_000
PIECES_A_CALL = 50_000
LONG_PIECE = 500
# Between the ids of two pieces; no id is negative, so these bytes never occur within or across ids.
PIECE_END = b"\xff\xff\xff\xff"
# Characters of scripts whose classes and cases are the same in all versions of Unicode; none
# combines with its neighbours.  Other characters are left to the tokenizers library.
SETTLED = frozenset(regex.findall(
    r"[[\p{L}\p{N}\p{P}\p{S}]&&[!-\u024f\u0400-\u052f\u2010-\u2027\u3041-\u30ff\u4e00-\u9fa5]]",
    "".join(map(chr, range(0x9fa6))), regex.V1))


def word_end_coder(spec: dict) -> Callable[[list[str]], list[bytes]] | None:
    """A function from pieces of SETTLED characters to their ids; None for another kind of tokenizer.

    ``spec`` is a tokenizer file of the kind that lowers the case, splits words and marks
    their last byte.  The mark becomes a space, which no word holds and which merges first,
    so that tiktoken's byte merges give the same words the same tokens, several times faster.
    Pieces share most of their words, so each distinct one is merged once a call.
    """
    model, steps = spec["model"], (spec["normalizer"] or {}).get("normalizers", [])
    mark = model.get("end_of_word_suffix")
    if not mark or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]:
        return None
    split, level = spec["pre_tokenizer"]["pretokenizers"]
    if (split["type"], level["type"], split["invert"]) != ("Split", "ByteLevel", True):
        return None
    # The file writes printable Latin-1 bytes as themselves and the others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def raw(token: str) -> bytes:
        word = token.removesuffix(mark)
        return bytes(map(byte_of.__getitem__, word)) + b" " * (word != token)

    order = [c + mark for c in byte_of] + ["".join(pair) for pair in model["merges"]] + list(byte_of)
    ids = np.array([model["vocab"][token] for token in order], np.int32)
    coder = tiktoken.Encoding("word ends", pat_str="[^ ]+ ", special_tokens={},
                              mergeable_ranks={raw(token): i for i, token in enumerate(order)})
    words = regex.compile(split["pattern"]["Regex"] + "|\n")
    ends_word = np.array([token.endswith(mark) for token in order])

    def encode(pieces: list[str]) -> list[bytes]:
        found = words.findall("\n".join([*pieces, ""]).lower())
        new = list({*found} - {"\n"})
        tokens = coder.encode_to_numpy(" ".join([*new, ""]), disallowed_special=())
        ends = ((np.flatnonzero(ends_word[tokens]) + 1) * 4).tolist()
        coded = ids[tokens].tobytes()
        known = {word: coded[a:b] for word, a, b in zip(new, [0, *ends], ends, strict=False)}
        known["\n"] = PIECE_END
        return b"".join(map(known.__getitem__, found)).split(PIECE_END)[:-1]

    return encode


@lru_cache(1)
def piece_coder(tokenizer_json: str, cached: int = CACHED_PIECES) -> Callable[[list[str]], list[bytes]]:
    """A function from distinct pieces of text to their ids, as 32-bit integers.

    Each piece is encoded once and remembered, up to ``cached`` pieces, by all
    tasks of a worker.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    quick = word_end_coder(json.loads(tokenizer_json))
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}

    def learn(new: list[str]) -> None:
        joined = "\n".join(new)
        held = [s for s in special if s in joined]
        easy = [quick is not None and len(t) < LONG_PIECE and SETTLED.issuperset(t)
                and not (held and any(s in t for s in held)) for t in new]
        if any(easy):
            known.update(zip(compress(new, easy), quick(list(compress(new, easy))), strict=True))
        if not all(easy):
            hard = [not e for e in easy]
            coded = tokenizer.encode_batch_fast(list(compress(new, hard)), add_special_tokens=False)
            known.update((p, np.array(c.ids, np.int32).tobytes())
                         for p, c in zip(compress(new, hard), coded, strict=True))

    def encode(pieces: list[str]) -> list[bytes]:
        coded = list(map(known.get, pieces))
        new = [piece for piece, ids in zip(pieces, coded, strict=True) if ids is None]
        if new:
            if len(known) > cached:
                known.clear()
            for at in range(0, len(new), PIECES_A_CALL):
                learn(new[at:at + PIECES_A_CALL])
            coded = [known[piece] if ids is None else ids for piece, ids in zip(pieces, coded, strict=True)]
        return coded

    return encode


def encode_texts(texts: pa.Array, code: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's begin, with the end of the last.

    The tokenizer never joins text across white space, so texts are cut at ASCII white
    space, and ``code`` gets each distinct piece of the batch once.
    """
    cut = pc.ascii_split_whitespace(texts)
    pieces = cut.values.dictionary_encode()
    coded = code(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
    begins = np.cumsum([0, *map(len, coded)]) // 4
    known = pa.ListArray.from_arrays(pa.array(begins, pa.int32()),
                                     pa.array(np.frombuffer(b"".join(coded), np.int32)))
    found = known.take(pieces.indices)
    return found.values.to_numpy(), found.offsets.to_numpy()[cut.offsets.to_numpy()]


def piece_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a single text to its ids, as 32-bit integers."""
    code = piece_coder(tokenizer_json)
    return lambda text: encode_texts(pa.array([text], pa.string()), code)[0].tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` and write doc_id, begin, n_tokens, tokens and shard below ``path``.

    Texts are put in order first, so that each is encoded once, where it is written;
    ``begin`` counts the ids before the document in its shard.
    """
    spark = docs.sparkSession
    bound_batches(spark, "4m")  # each worker holds the pieces it knows beside its batch
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, begin = piece_coder(vocabulary.value), 0
        for batch in batches:
            ids, ends = encode_texts(batch["text"], code)
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends.astype(np.int64) + np.arange(len(ends))
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(begin + ends[:-1]), pa.array(np.diff(ends)), tokens],
                ["doc_id", "begin", "n_tokens", "tokens"])
            begin += int(ends[-1])

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    coded = ordered.mapInArrow(encode, "doc_id long, begin long, n_tokens long, tokens array<int>")
    coded.withColumn("shard", F.spark_partition_id()).write.options(**FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows.  Filters on doc_id and unread columns skip pages and row groups."""
    return spark.read.schema(
        "doc_id long, begin long, n_tokens long, tokens array<int>, shard int").parquet(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """One row a written row: doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of ids of all documents before it, and the checksum is
    that of the ids as little-endian 32-bit integers.
    """
    bound_batches(tokens.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ends = lists.offsets.to_numpy()
            flat = lists.values.to_numpy().astype("<i4", copy=False)
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["doc_id"], batch["begin"], pa.array(np.diff(ends), pa.int64()),
                 pa.array(crcs, pa.int64())],
                ["shard", "doc_id", "begin", "n_tokens", "ids_crc32"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    rows = tokens.select("shard", "doc_id", "begin", "tokens").mapInArrow(
        sums, "shard int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return rows.join(shards, "shard").select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
