"""Byte-level BPE: texts to token ids by the ranks of a vocabulary file, and back.

A text is split into words by the vocabulary's pattern.  The words that occur
often are counted over the whole corpus, and each distinct one is encoded once
by Spark expressions: a fold over its byte array that merges, step by step, the
leftmost pair of pieces with the lowest rank, looked up in a literal rank map.
The encoded words are a table of proven size that every task reads; words too
rare or too long for it are encoded where they occur, by the same merges.

Decoding looks up each id's bytes in a literal array and concatenates them.

Defined results: a null or empty text has no ids and decodes to no bytes;
special tokens' strings are ordinary text; other columns are ignored.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from .common import bound_batches, written

#: Unicode white space, written out because engines differ in what \s covers.
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Contractions, then letters, digits and other signs with an optional space before, then space.
WORD = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SLOTS = 1 << 16
TABLE_WORDS = 200_000
TABLE_WORD_CHARS = 64


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file has one token a line: its bytes in base 64, a space, its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def literal_ranks(ranks: dict[bytes, int]) -> Column:
    """The rank map as a constant: an array of SLOTS slots by CRC-32, each with its few tokens.

    Spark searches a map from end to end; a slot is found by its position.
    """
    slots: list[list[dict]] = [[] for _ in range(SLOTS)]
    for token, rank in ranks.items():
        slots[zlib.crc32(token) % SLOTS].append(
            {"t": base64.b64encode(token).decode(), "r": rank})
    return F.from_json(F.lit(json.dumps(slots)), "array<array<struct<t:binary,r:int>>>")


def encode_word(word: Column, ranks: Column) -> Column:
    """The ids of one word: a fold that merges its best pair of pieces until none has a rank."""
    def rank(piece: Column) -> Column:
        slot = F.get(ranks, (F.crc32(piece) % SLOTS).cast("int"))
        return F.get(F.filter(slot, lambda e: e["t"] == piece), F.lit(0))["r"]

    data = word.cast("binary")
    size = F.octet_length(data)
    single = F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(data, i, 1))

    def merge(pieces: Column, _: Column) -> Column:
        pairs = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece, i: F.struct(
            rank(F.concat(piece, F.get(pieces, i + 1))).alias("r"), i.alias("i")))
        best = F.array_min(F.filter(pairs, lambda pair: pair["r"].isNotNull()))
        # A one-element array names the best pair, so that it is looked for once a step.
        return F.transform(F.array(best["i"]), lambda at: F.when(at.isNull(), pieces).otherwise(
            F.concat(F.slice(pieces, 1, at),
                     F.array(F.concat(F.get(pieces, at), F.get(pieces, at + 1))),
                     F.slice(pieces, at + 3, F.size(pieces)))))[0]

    merged = F.aggregate(F.sequence(F.lit(2), size), single, merge)
    return F.when(rank(data).isNotNull(), F.array(rank(data))).when(
        size == 1, F.transform(single, rank)).otherwise(F.transform(merged, rank))


def frequent_words(docs: DataFrame, limit: int = TABLE_WORDS) -> DataFrame:
    """At most ``limit`` distinct words of all texts: those with the highest counts.

    The counts' own histogram tells from which count on words fit into the limit.
    """
    words = docs.select(F.explode(F.regexp_extract_all(
        "text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = written(words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .filter((F.col("n") > 1) & (F.length("word") <= TABLE_WORD_CHARS)), "words")
    level = F.floor(F.log2("n") * 4).cast("int")
    least, total = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            least = row["level"] + 1
            break
    return counts.filter(level >= least).select("word")


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """word and ids of each distinct word."""
    # A one-element array names the rank map, so that the plan holds it once.
    ids = F.transform(F.array(literal_ranks(ranks)), lambda r: encode_word(F.col("word"), r))[0]
    return words.select("word", ids.alias("ids"))


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one word, with a queue, so that very long words stay cheap."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # of the piece that starts here; 0 once merged away
    before = list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < len(word) and (r := ranks.get(word[start:ends[middle]])) is not None:
            heapq.heappush(queue, (r, start, ends[middle]))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if not middle or middle >= len(word) or ends[middle] != end:
            continue  # one of the two pieces has changed since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return ids


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], limit: int = TABLE_WORDS,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns ``keep``, and ids of every whole text."""
    spark = docs.sparkSession
    bound_batches(spark, "2m")  # each worker holds a table of words beside its batch
    names = ["doc_id", *keep]
    texts = docs.select(*names, F.coalesce("text", F.lit("")).alias("text"))
    table = encode_words(frequent_words(texts, limit), ranks).toArrow()
    shared = spark.sparkContext.broadcast((table, ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(*shared.value)
        for batch in batches:
            flat, ends = array("i"), [0]
            for text in batch["text"]:
                words(text.as_py(), flat)
                ends.append(len(flat))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(flat, np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), ids], [*names, "ids"])

    schema = texts.select(*names).schema.add("ids", ArrayType(IntegerType()))
    return texts.mapInArrow(encode, schema)


def word_encoder(table: pa.Table, ranks: dict[bytes, int]) -> Callable[[str, array], None]:
    """A function that appends a text's ids to an array.  It remembers a bounded number of words."""
    import regex

    find = regex.compile(WORD).findall
    known: dict[str, bytes] = {}
    for part in table.to_batches():
        ends = (part["ids"].offsets.to_numpy() * 4).tolist()
        flat = part["ids"].values.to_numpy().astype(np.int32, copy=False).tobytes()
        known.update((w.as_py(), flat[a:b]) for w, a, b in zip(part["word"], ends, ends[1:], strict=False))
    rare: dict[str, bytes] = {}

    def encode(text: str, out: array) -> None:
        if len(rare) > TABLE_WORDS:
            rare.clear()
        for word in find(text):
            ids = known.get(word) or rare.get(word)
            if ids is None:
                ids = rare[word] = array("i", merge_bytes(word.encode(), ranks)).tobytes()
            out.frombytes(ids)

    return encode


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of a text from its ids."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of ids, a digest of the ids, and one of the bytes they decode to."""
    return encode_texts(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
