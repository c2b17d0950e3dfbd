"""Near copies: an exact join of documents whose sets of word shingles are similar.

Two documents are linked when 100 * |intersection| >= percent * |union| of
their sets of hashed shingles.  All such links count, however large a group:

1. Equal sets are merged, so exact copies cost one row each.
2. Each set's keys are its rarest shingles, just so many that linked sets must
   share some.  Passages that many documents quote are common, so they rarely
   are keys and don't tie unrelated documents together.
3. Sets connected by keys form clusters.  A cluster, sorted by size, is cut into
   tiles of bounded weight; pairs of tiles whose sizes are compatible are
   compared.  Bit counts of hashed bitmaps bound each overlap from above, and
   only pairs that pass are intersected exactly.  Sets already connected need no
   comparison, so a large group of near copies takes about one a member.

Words are runs without ASCII white space, A to Z in lower case.  Defined
results: fewer words than a shingle form one shingle; a text without words, or a
null one, has an empty set and no links; rows that share a doc_id are each
returned, in one group; a row without a doc_id has none; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ranking import bounded_broadcast, rank_within
from .common import bound_batches, written
from .components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
BITMAP_WORDS = 16
TILE_SHINGLES = 12_000_000
LEAST_WEIGHT = 200
ROUNDS = 3
#: So many frequent shingles are known to every task; 16 bytes each.
COMMON = 1_000_000
CHUNK_BYTES = 1 << 20
#: Up to so many ids are sent to the texts; beyond, both are shuffled.
MOVED_IDS = 500_000

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_PLACES = _RANDOM.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
_BASE = int(_RANDOM.integers(0, 1 << 64, 1, np.uint64)[0]) | 5
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    return tuple(np.multiply.accumulate(np.concatenate(
        [np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in
        (_BASE, pow(_BASE, -1, 1 << 64)))


def _shingles_of_chunk(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    edges = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    whole = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        whole += hashes[i:len(hashes) - words + 1 + i] * _PLACES[i] if len(whole) else 0
    whole = mix(whole)
    found = []
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a >= words:
            found.append(np.unique(whole[a:b - words + 1]))
        else:
            few = (hashes[a:b] * _PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64)
            found.append(mix(few + np.uint64(b - a)) if b > a else few[:0])
    return found


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, worked out for many texts at once."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode().lower())
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            yield from _shingles_of_chunk(chunk, words)
            chunk, size = [], 0
    if chunk:
        yield from _shingles_of_chunk(chunk, words)


def spare_keys(size: int) -> int:
    """So many keys do linked sets share at least, when ``size`` is the smaller one's."""
    return 1 + size // 10


def agreement_keys(shingles: np.ndarray, percent: int, common: np.ndarray,
                   counts: np.ndarray) -> np.ndarray:
    """The set's first shingles in an order that is the same for all sets, rare ones first.

    Linked sets share at least ``percent`` of the larger one.  So few others can
    stand before their first shared shingles that these are within both sets' keys.
    ``common`` lists frequent shingles in ascending order, ``counts`` how often they occur.
    """
    size = len(shingles)
    n = min(size, size + size * -percent // 100 + spare_keys(size))
    if not len(common) or not size:
        return shingles[:n]
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    often = np.where(common[at] == shingles, counts[at], 0)
    return shingles[np.argsort(often, kind="stable")[:n]]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, and two digests that are equal for equal sets."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist(), words))
            digests = [np.array([mix(s + p).sum(dtype=np.uint64) for s in sets], np.uint64)
                       .view(np.int64) for p in _PLACES[:2]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 *map(pa.array, digests)], ["doc_id", "n_shingles", "digest_a", "digest_b"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest_a long, digest_b long")


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles in ascending order, and their counts.

    Shingles count where a batch of documents repeats them, and the COMMON most
    frequent are listed.  They only set the order of keys: any list gives the same links.
    The list comes as Arrow columns, as a million row objects would fill the driver.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist(), words))
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[times > 1].view(np.int64)),
                                              pa.array(times[times > 1])], ["shingle", "n"])

    rows = docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    common = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    return common[order], rows["n"].to_numpy()[order]


def shared_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """a and b: each document and the least one that shares an agreement key with it.

    Unrelated documents that quote one passage may share a few keys, but linked
    ones share more, so documents below that have no partners and leave.  Each
    round of leaving may unmask others.
    """
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(common_shingles(docs, words))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist(), words))
            least = [spare_keys(-(len(s) * -percent // 100)) for s in sets]
            keys = _lists([agreement_keys(s, percent, *order.value) for s in sets])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(least, pa.int32()), keys],
                                             ["a", "least", "keys"])

    rows = written(docs.select("doc_id", "text").mapInArrow(
        keys_of, "a long, least int, keys array<long>"), "keys").select(
        "a", "least", F.explode("keys").alias("key"))

    def met(rows: DataFrame) -> DataFrame:
        shared = written(rows.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last"))
                         .filter("b < last").select(F.col("key").alias("met"), "b"), "met-keys")
        return written(rows.join(shared, F.col("key") == F.col("met")).select(
            "a", "least", "key", "b"), "shared-keys")

    rows = met(rows)
    for _ in range(ROUNDS):
        enough = rows.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.first("least").alias(
            "wanted")).filter("n >= wanted").select(F.col("a").alias("stays"))
        rows = met(rows.join(enough, F.col("a") == F.col("stays"), "left_semi").drop("b"))
    return rows.filter("a != b").select("a", "b").distinct()


def tile_pairs(clusters: DataFrame, percent: int) -> DataFrame:
    """doc_id, cluster, low and high: each pair of tiles in which a document is to be compared.

    ``clusters`` has doc_id, cluster and n_shingles.  Tiles follow the sizes, and
    size times rank bounds what a tile holds.
    """
    ranked = rank_within(clusters, ["cluster"], ["n_shingles", "doc_id"], "place", rank_type="long")
    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
    tiled = written(ranked.withColumn("tile", F.floor(
        (F.col("place") - 1) * weight / TILE_SHINGLES)), "tiles")
    spans = tiled.groupBy("cluster", "tile").agg(F.min("n_shingles").alias("least"),
                                                 F.max("n_shingles").alias("most"))
    high = spans.select(F.col("cluster").alias("of"), F.col("tile").alias("high"),
                        F.col("least").alias("high_least"))
    pairs = spans.join(high, (F.col("cluster") == F.col("of")) & (F.col("tile") <= F.col("high")) &
                       (F.col("most") * 100 >= F.col("high_least") * percent))
    sides = pairs.select("cluster", F.col("tile").alias("low"), "high", F.explode(
        F.array_distinct(F.array("tile", "high"))).alias("tile"))
    return tiled.join(sides, ["cluster", "tile"]).select("doc_id", "cluster", "low", "high", "tile")


def link_tiles(ids: list[int], tiles: np.ndarray, sets: list[np.ndarray],
               percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is linked among these sets; sets come in order of size."""
    n, sizes, cross = len(sets), np.array([len(s) for s in sets]), tiles[0] != tiles[-1]
    bits = np.zeros((n, BITMAP_WORDS * 64), bool)
    for row, s in zip(bits, sets, strict=True):
        row[(s % np.uint64(bits.shape[1])).astype(np.int64)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    group = np.arange(n)
    least = np.searchsorted(sizes * 100, sizes * percent)
    for i in range(n):
        others = group[least[i]:i] != group[i]
        if cross:
            others &= tiles[least[i]:i] != tiles[i]
        near, step = np.flatnonzero(others) + least[i], 1
        while len(near):
            block, near = near[-step:], near[:-step]
            missing = np.bitwise_count(bits[block] & ~bits[i]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[block] - missing, sizes[i])
            passed = most * (100 + percent) >= percent * (sizes[block] + sizes[i])
            for j in block[passed][::-1]:
                if group[i] == group[j]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == group[j]] = group[i]
                    yield ids[i], ids[j]
            near, step = near[group[near] != group[i]], step * 4


def similar_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """a and b: true links that connect each group of linked documents."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _lists(list(shingle_sets(batch["text"].to_pylist(), words)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets],
                                             [*batch.schema.names[:-1], "shingles"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                lists = batch["shingles"]
                ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
                names = zip(*(batch[c].to_pylist() for c in
                              ("cluster", "low", "high", "tile", "doc_id")), strict=True)
                for i, name in enumerate(names):
                    yield name, flat[ends[i]:ends[i + 1]].copy()

        for _, members in groupby(rows(), key=lambda row: row[0][:3]):
            names, sets = zip(*members, strict=True)
            order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), names[i][4]))
            found = list(link_tiles([names[i][4] for i in order],
                                    np.array([names[i][3] for i in order]),
                                    [sets[i] for i in order], percent))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in
                                                  zip(*found, strict=True)], ["a", "b"])

    pairs = tile_pairs(clusters, percent)
    # Few documents have near copies; where their ids are few enough, texts need not move.
    wanted = bounded_broadcast(pairs.withColumnRenamed("doc_id", "id"), MOVED_IDS)
    sets = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id")).select(
        "doc_id", "cluster", "low", "high", "tile", "text").mapInArrow(
        sets_of, "doc_id long, cluster long, low long, high long, tile long, shingles array<long>")
    return sets.repartition("cluster", "low", "high").sortWithinPartitions(
        "cluster", "low", "high").mapInArrow(links, "a long, b long")


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                     percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id that links lead to."""
    bound_batches(docs.sparkSession)
    sets = written(describe_sets(docs, words), "shingle-sets")
    some = sets.filter("n_shingles > 0")
    copies = written(some.groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        .drop("n"), "copies")
    firsts = written(some.select("doc_id", "digest_a", "digest_b").join(
        copies, ["digest_a", "digest_b"]).groupBy("doc_id").agg(
        F.min("first_id").alias("first_id")), "copy-ids")
    repeated = bounded_broadcast(firsts.filter("doc_id != first_id").select("doc_id"), MOVED_IDS)
    meets = shared_keys(docs.join(repeated, "doc_id", "left_anti"), words, percent)
    clusters = connected_components(meets).join(
        sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles")
    links = connected_components(similar_links(docs, clusters, words, percent))
    group = links.select(F.col("node").alias("first_id"), "component")
    return (sets.select("doc_id", "n_shingles").join(firsts, "doc_id", "left")
            .withColumn("first_id", F.coalesce("first_id", "doc_id"))
            .join(group, "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that come first in their group of near copies."""
    groups = near_copy_groups(docs, **options)
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
