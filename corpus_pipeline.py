"""From raw documents to token ids, in five stages.

Every stage works on all documents that the one before it kept. ``run`` writes
each stage's documents as Parquet to the shared folder and reads them again,
so a stage that fails can be started from the files of its predecessor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm import byte_bpe, decontaminate, fuzzy_lines, jaccard_join, language
from barlens.llm.graph import few, saved
from barlens.session import new_output_dir, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_LANGUAGE_SCORE = 0.25  # share of a text's n-grams that its language must contain


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among the ids; texts are not shuffled if these are few."""
    gone = few(saved(ids.select("doc_id").distinct()))
    return docs.join(gone, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that fit none of the languages learned from the labelled ones."""
    found = language.identify_languages(docs, language.learn_filter(docs))
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return without(docs, rejected)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line exactly or nearly, and documents made of such lines only."""
    return fuzzy_lines.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    later = jaccard_join.similar_components(docs).where("doc_id <> component_id")
    return without(docs, later)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packed token ids of every document, with a digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "n_tokens", F.col("packed").alias("token_ids"), F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents under ``sf_dir`` that all stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
