"""SimHash fingerprints of documents, and the search for close ones.

A document's terms are its pairs of adjacent words (a lone word is a term of
its own).  Each term's 64-bit hash votes on every bit, for 1 where it is set
and against where it is not, with the number of the term's occurrences as its
weight; the signs of the sums are the fingerprint.  Texts that share most of
their terms differ in few bits.

The search cuts fingerprints into blocks.  Two fingerprints that differ in at
most r bits differ in at most r / blocks bits of some block, so a table for each
block finds all of them when it is asked for every key that close to the query's.
Only queries are multiplied by the keys they ask for; a held fingerprint has one
key a block.

Defined results: a null text counts as empty; a text without words has the
fingerprint 0; equal texts have equal fingerprints; repeated rows are merged
when their other columns are equal too.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Copies that share 0.8 of their five-word shingles were up to 9 bits apart in 10,000 documents;
#: 11 is the largest distance that costs no more keys than 9.
RADIUS = 11
BLOCKS = 4
TWO_COUNTERS = (1 << 32) | 1


def term_hashes(text: Column) -> Column:
    """The hashes of all pairs of adjacent words, repeated as often as the pairs are."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP, -1), "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def pairs(h: Column) -> Column:
        return F.when(F.size(h) < 2, h).otherwise(F.zip_with(
            F.slice(h, 1, F.size(h) - 1), F.slice(h, 2, F.size(h)),
            lambda a, b: F.xxhash64(a, b)))

    # A one-element array names the hashes, so that they are computed once.
    return F.transform(F.array(hashes), pairs)[0]


def fingerprint_texts(texts: DataFrame, text: str = "text", name: str = "bits") -> DataFrame:
    """The other columns of ``texts`` and the 64-bit fingerprint ``name`` of its column ``text``.

    The votes are plain sums, combined before the shuffle.  Each sum holds two
    counters of 32 bits, for a bit of the lower and of the upper half.
    """
    keys = [c for c in texts.columns if c != text]
    terms = texts.select(*keys, F.explode_outer(term_hashes(F.col(text))).alias("_term"))
    votes = terms.groupBy(*keys).agg(F.count("_term").alias("_terms"), *[
        F.coalesce(F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(F.lit(TWO_COUNTERS))),
                   F.lit(0)).alias(f"_votes{i}") for i in range(32)])
    bits = []
    for i in range(32):
        lower = F.col(f"_votes{i}").bitwiseAND(F.lit((1 << 32) - 1))
        upper = F.shiftrightunsigned(f"_votes{i}", 32)
        bits += [F.shiftleft((count * 2 > F.col("_terms")).cast("long"), place)
                 for count, place in ((lower, i), (upper, i + 32))]
    return votes.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias(name))


def as_text(bits: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / 64.0


def signed(bits: int) -> int:
    """An unsigned number of 64 bits as the long with the same bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def block_places(blocks: int) -> list[range]:
    """The places of the bits of each block."""
    return [range(64 * i // blocks, 64 * (i + 1) // blocks) for i in range(blocks)]


def near_fingerprints(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS,
                      blocks: int = BLOCKS) -> DataFrame:
    """query, found and n: all fingerprints of ``corpus`` within ``radius`` bits of a query.

    Both sides have a column ``bits``; ``n`` counts the rows of ``corpus`` with
    that fingerprint.  Equal fingerprints are merged first, so copies cost
    nothing, and each pair is reported by the first table that holds it.  Fewer
    ``blocks`` make larger keys and fewer candidates, but more keys a query.
    """
    places, flips = block_places(blocks), radius // blocks
    masks = [signed(sum(1 << i for i in block)) for block in places]
    changes = [(table, signed(sum(1 << i for i in chosen))) for table, block in enumerate(places)
               for n in range(flips + 1) for chosen in combinations(block, n)]
    asks = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(change).cast("long").alias("change"))
                     for table, change in changes])
    covers = F.array(*[F.lit(m).cast("long") for m in masks])
    asked = (queries.select(F.col("bits").alias("query")).distinct()
             .select("query", F.explode(asks).alias("ask"))
             .select("query", "ask.table", F.col("query").bitwiseXOR(F.col("ask.change"))
                     .bitwiseAND(F.get(covers, F.col("ask.table"))).alias("key")))
    held = (corpus.groupBy(F.col("bits").alias("found")).agg(F.count(F.lit(1)).alias("n"))
            .select("found", "n", F.posexplode(covers).alias("table", "cover"))
            .select("found", "n", "table", F.col("found").bitwiseAND(F.col("cover")).alias("key")))
    apart = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(F.bit_count(apart.bitwiseAND(F.lit(m))) <= flips, table)
                         for table, m in enumerate(masks)])
    close = (asked["table"] == held["table"]) & (asked["key"] == held["key"]) & (
        F.bit_count(apart) <= radius) & (first == asked["table"])
    # The queries' keys are small in bytes but many; merging keeps them out of a broadcast.
    return asked.hint("merge").join(held, close).select("query", "found", "n")
