"""Ranked lexical search: the best documents for each item of a query set, exactly.

A document's terms are runs of letters and digits, with A-Z lower-cased.  A
document scores, summed over the item's distinct terms, the term's weight times
the term's impact in the document; both are whole numbers:

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    impact = 10^9 tf div (1000 tf + 20 m)      m = 50 + 50 n N div L

with N documents that have terms, L terms in all of them, n in this one, df
documents that hold the term and tf times in this one.

Documents are scored a tile at a time by a dense matrix product: weights of the
item terms that occur in the tile, times their impacts.  The product runs in
double precision on tiles so narrow that no sum reaches 2^53, so it is exact,
and the tiles' sums are added as 64-bit integers.

Defined results: a null text has no terms; rows with one item_id are one item
that asks for the terms of all of them; an item without terms, or whose terms no
document has, finds nothing; repeated document rows are ranked one by one, and
rows without a doc_id after those that score the same; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ascii_lower
from ..plans.ranking import top_k
from .common import bound_batches, written

#: Bytes of terms are kept, A-Z in lower case; all others become spaces.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: The same as a pattern: digits, letters and everything beyond ASCII.
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
#: At most about so many pairs of item and term are sought in one pass over the documents.
PASS_PAIRS = 1_000_000
TILE_DOCUMENTS, TILE_TERMS, TILE_ITEMS = 512, 4096, 256
TOP_IMPACT = 10 ** 6
NO_ID = (1 << 63) - 1


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms and, for terms of ``vocabulary``, their numbers and counts."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch["text"].cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32()))
                     for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *lists],
                ["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Weights:
    """The weights of all items' terms as triples, and the corpus counts that impacts need."""

    items: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_items: int
    n_terms: int
    n_documents: int
    all_terms: int

    def scores(self, n: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray,
               first: int) -> np.ndarray:
        """Scores of TILE_ITEMS items from ``first`` on (rows) in a tile of documents (columns)."""
        used, column = np.unique(terms, return_inverse=True)
        m = 50 + 50 * n * self.n_documents // self.all_terms
        at = np.repeat(np.arange(len(n)), np.diff(ends))
        impact = 10 ** 9 * counts // (1000 * counts + 20 * m[at])
        lo, hi = np.searchsorted(self.items, (first, first + TILE_ITEMS))
        place = np.full(self.n_terms, -1)
        place[used] = np.arange(len(used))
        asked = place[self.terms[lo:hi]]
        rows, values = self.items[lo:hi][asked >= 0] - first, self.values[lo:hi][asked >= 0]
        asked = asked[asked >= 0]
        total = np.zeros((min(TILE_ITEMS, self.n_items - first), len(n)), np.int64)
        width = min(TILE_TERMS, (1 << 53) // (TOP_IMPACT * max(1, int(self.values.max(initial=1)))))
        for left in range(0, len(used), width):
            size = min(width, len(used) - left)
            weight, impacts = np.zeros((len(total), size)), np.zeros((size, len(n)))
            here = (asked >= left) & (asked < left + size)
            weight[rows[here], asked[here] - left] = values[here]
            here = (column >= left) & (column < left + size)
            impacts[column[here] - left, at[here]] = impact[here]
            total += (weight @ impacts).astype(np.int64)
        return total


class Best:
    """The ``k`` best documents of each item so far; equal scores go to the lower doc_id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.items = self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, first: int) -> None:
        # Every document that ties with the k-th score stays until ids decide.
        least = self.least[first:first + len(scores)]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        items = np.concatenate([self.items, row + first])
        found = np.concatenate([self.scores, scores[row, column]])
        ids = np.concatenate([self.ids, ids[column]])
        order = np.lexsort((ids, -found, items))
        items, found, ids = items[order], found[order], ids[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        self.items, self.scores, self.ids = (v[place < self.k] for v in (items, found, ids))
        full = place == self.k - 1
        self.least[items[full]] = found[full]


def search_pass(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` documents an item and task, for items and terms (item_id, term) of bounded number."""
    spark = docs.sparkSession
    pairs = asked.toArrow()
    item_ids = pairs["item_id"].combine_chunks().dictionary_encode("encode")
    terms = pairs["term"].combine_chunks().dictionary_encode()
    counted = written(count_terms(docs, {t.encode(): i for i, t in enumerate(
        terms.dictionary.to_pylist())}), "item-terms")
    n_documents, all_terms = counted.filter("n_terms > 0").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(terms.dictionary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1)))
                       for df in held], np.int64)
    rows, columns = (np.asarray(a.indices, np.int64) for a in (item_ids, terms))
    order = np.argsort(rows, kind="stable")
    shared = spark.sparkContext.broadcast((item_ids.dictionary, Weights(
        rows[order], columns[order], weight[columns[order]], len(item_ids.dictionary), len(held),
        n_documents, all_terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = shared.value
        best = Best(weights.n_items, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(start, TILE_DOCUMENTS)
                ends = tile["terms"].offsets.to_numpy()
                terms, counts = (tile[c].values.to_numpy()[ends[0]:ends[-1]].astype(np.int64)
                                 for c in ("terms", "counts"))
                ids = tile["doc_id"].fill_null(NO_ID).to_numpy()
                for first in range(0, weights.n_items, TILE_ITEMS):
                    best.add(weights.scores(tile["n_terms"].to_numpy(), ends, terms, counts, first),
                             ids, first)
        ids = pa.array(best.ids, pa.int64(), mask=best.ids == NO_ID)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(best.items)), ids, pa.array(best.scores)],
            ["item_id", "doc_id", "score"])

    schema = asked.select("item_id").schema.add("doc_id", "long").add("score", "long")
    return counted.filter(F.size("terms") > 0).mapInArrow(search, schema)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents of each item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Items are dealt
    over as many passes as keep each pass's item terms within PASS_PAIRS.
    """
    terms = F.regexp_extract_all(ascii_lower("text"), F.lit(f"[{LETTERS}]+"), F.lit(0))
    pairs = written(items.select("item_id", F.explode(terms).alias("term")).distinct(), "item-queries")
    passes = max(1, math.ceil(pairs.count() / PASS_PAIRS))
    dealt = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [search_pass(docs, pairs.filter(dealt == i), k) for i in range(passes)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    # First among a share of the tasks, so that no item's candidates meet in one place at once.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = top_k(every.withColumn("share", F.spark_partition_id() % 256), ["item_id", "share"], order, k)
    return top_k(some.drop("rank", "share"), ["item_id"], order, k).select(
        "item_id", "rank", "doc_id", "score")
