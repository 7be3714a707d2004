"""The operators applied to the tables of one folder, with production settings.

Each function takes the session and the folder and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (decontaminate, jaccardjoin, linededup, lm, neardup, packing, passages, personal, quality,
                          tokens, webtext)

#: The tokenizer splits at white space and drops it.
TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds each document."""
    return lm.score_texts(_documents(spark, sf_dir))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return neardup.near_duplicates(_documents(spark, sf_dir), size=2).drop("doc")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold personal data and credentials."""
    return personal.find_personal(_documents(spark, sf_dir))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages of several lines that another document keeps."""
    return linededup.remove_repeated_lines(_documents(spark, sf_dir)).select("row.doc_id", "text", "n_removed")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere in runs of 35 words, and what is left."""
    found = passages.remove_repeated_passages(_documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, and which."""
    found = decontaminate.find_questions(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "share", "n_slots")


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and why others don't."""
    found = quality.quality_verdicts(_documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "distance")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of equal length."""
    return packing.pack(_documents(spark, sf_dir), _tokenizer())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return webtext.extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one sequence."""
    return tokens.count_tokens(_documents(spark, sf_dir), _tokenizer(), by_word=True)


def joined_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccardjoin.similar_sets(_documents(spark, sf_dir), size=3, percent=90)
