"""Jobs that apply each operator, with production settings, to a whole table of a folder.

Each function takes the session and the folder that holds ``<table>.parquet``. Tokenizer
files lie in ``tokenizer_dir``, by default the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (cross_parsing, decontamination, kneser_ney, line_frequency, line_windows, merge_dropout, multi_index,
                           packing, simhash_trie, url_filter, wavelet)
from starforge.settings import ensure_checkpoint_dir
from starforge.sources.tables import read_sheet

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BYTE_BPE_BITS = 16
TOXIC_SCORE = 0.7
#: Shingle length and differing bits of SimHash near-duplicates.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Hosts with the start of a path, and what to do with their pages.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def encode_with_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document with merge-dropout, and whether they decode to the very text."""
    return merge_dropout.round_trip(read_sheet(spark, folder, "documents"), tokenizer(PIECE_BPE), dropout=0.1, seed=1)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of those that are not held out."""
    documents = read_sheet(spark, folder, "documents")
    found = cross_parsing.identify_languages(documents, cross_parsing.fit_languages(documents, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    documents = read_sheet(spark, folder, "documents")
    model = kneser_ney.fit_toxicity(documents, read_sheet(spark, folder, "labels"), ~held_out())
    scored = kneser_ney.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the listed hosts and paths let each page in."""
    rules = spark.createDataFrame(URL_RULES, "url string, verdict string")
    return url_filter.judge_urls(read_sheet(spark, folder, "pages"), rules)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack(read_sheet(spark, folder, "documents"), tokenizer(BYTE_BPE))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label at a cosine of 0.98 or more."""
    return multi_index.near_duplicate_vectors(read_sheet(spark, folder, "embeddings"), threshold=0.98)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash_trie.near_duplicates(read_sheet(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as wavelet matrices and read back where each document lies."""
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-shards-{uuid.uuid4().hex}"
    wavelet.write_token_shards(read_sheet(spark, folder, "documents"), tokenizer(BYTE_BPE), BYTE_BPE_BITS, target)
    return wavelet.read_token_shards(spark.read.parquet(target))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return line_frequency.judge_documents(read_sheet(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of three lines or more that an earlier place already has."""
    return line_windows.remove_repeated_lines(read_sheet(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a run of ten words of a benchmark item."""
    return decontamination.find_contamination(read_sheet(spark, folder, "documents"), read_sheet(spark, folder, "benchmark"))
