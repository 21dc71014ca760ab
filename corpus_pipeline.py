"""From raw documents to training sequences, stage by stage.

Every stage takes the documents that the one before it kept, written as Parquet, so a stage
can be run again by itself: toxic documents go, then those of poor quality, then passages
that an earlier document already has, then near-duplicates; what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import jobs, kneser_ney, line_frequency, line_windows, packing, simhash_trie
from starforge.operators.materialize import materialize
from starforge.sources.tables import read_sheet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit by a model of the folder's labels."""
    model = kneser_ney.fit_toxicity(docs, read_sheet(spark, sf_dir, "labels"), F.lit(True))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    scored = kneser_ney.score_toxicity(docs.select("text", others), model).where(F.col("score") < jobs.TOXIC_SCORE)
    return scored.select(*[F.col(c if c == "text" else f"others.{c}") for c in docs.columns])


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    return line_frequency.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier place has; n_chars follows the text."""
    cut = line_windows.remove_repeated_lines(docs)
    size = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", size).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_trie.keep_one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in their training sequences."""
    return packing.pack(docs, jobs.tokenizer(jobs.BYTE_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_sheet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
