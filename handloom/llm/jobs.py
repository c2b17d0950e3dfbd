"""Jobs of (spark, folder): each runs one operator over a whole table of the folder.

``TOKENIZER_DIR`` in the environment names the folder of the vocabulary files,
where a caller does not.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from .byte_pairs import load_ranks, token_digests
from .lexical_search import search_documents
from .line_quality import fit_line_field, measure_documents
from .main_text import extract_main_text
from .mixing import mix_report
from .near_copies import near_copy_groups
from .personal_data import personal_data_digests
from .piece_spans import piece_digests, read_model
from .token_files import read_tokens, token_index, write_tokens

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, path, "pages"))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in a mix of sources, small ones lifted."""
    return mix_report(_table(spark, path, "documents"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Word and line measures of every document, and whether the quality rules keep it."""
    docs = _table(spark, path, "documents")
    return measure_documents(docs, fit_line_field(docs, _table(spark, path, "labels")))


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts and offsets of personal data in every document."""
    return personal_data_digests(_table(spark, path, "documents"))


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near copies by four-word shingles, at a similarity of 0.85."""
    return near_copy_groups(_table(spark, path, "documents"), words=4, percent=85)


def byte_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    return token_digests(_table(spark, path, "documents"), load_ranks(vocabulary(BYTE_RANKS)))


def token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents' token ids, and report from the files where each one lies."""
    out = new_run_dir(spark, "tokens")
    write_tokens(_table(spark, path, "documents"), out, vocabulary(WORD_TOKENIZER), END_ID)
    return token_index(read_tokens(spark, out))


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by shared terms."""
    return search_documents(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def piece_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    return piece_digests(_table(spark, path, "documents"), read_model(vocabulary(PIECE_MODEL)))
