"""From raw documents to token ids: filter, drop near copies, mask, mix and encode.

Each stage takes (spark, docs, folder) and returns what the next one reads; all but
the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.llm.byte_pairs import encode_texts, load_ranks
from handloom.llm.common import written
from handloom.llm.jobs import BYTE_RANKS, vocabulary
from handloom.llm.line_quality import fit_line_field, keep_content
from handloom.llm.mixing import in_mixed_order, with_place
from handloom.llm.near_copies import keep_one_of_each_group
from handloom.llm.personal_data import mask_personal_data


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and consist mostly of content lines."""
    return keep_content(docs, fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word shingles."""
    return keep_one_of_each_group(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in an order that keeps each source close to its target weight."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, place in the mix (from 0) and token ids; ``docs`` is the mix as written."""
    return encode_texts(with_place(docs), load_ranks(vocabulary(BYTE_RANKS)), keep=("place",))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
