"""The text-corpus jobs over the tables of a data folder, each a function of (spark, data_dir).

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (
    decontaminate,
    language_mixture,
    ngram_join,
    piece_transducer,
    quality_classifier,
    quality_rules,
    source_mix,
    token_counts,
    token_files,
    warc,
    wrapper,
)
from tollgate.session import run_path
from tollgate.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal texts."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and in tokens, and whether it exceeds a model's context."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, and index the files by document."""
    path = run_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document for a SentencePiece model."""
    return piece_transducer.encode(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page, without the site around it."""
    return wrapper.main_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, and list the records read back from them."""
    path = run_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_pages(spark, path)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass plain counts and the perplexity band of their language."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of each document."""
    return quality_classifier.scored(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by its text."""
    return language_mixture.identified(read_table(spark, data_dir, "documents"))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, with the target of its source."""
    drawn = source_mix.copies(read_table(spark, data_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
