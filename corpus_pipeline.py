"""A training corpus from raw documents, in stages that each work on what the one before kept.

``STAGES`` lists the stages in order. Each takes the session, the documents so far
and the data folder; all but the last return documents with the columns they came
with. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.llm import decontaminate, ngram_join, piece_transducer, quality_classifier, quality_rules
from tollgate.llm.jobs import tokenizer_path
from tollgate.llm.store import stored
from tollgate.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _without(docs, quality_classifier.scored(docs, read_table(spark, data_dir, "labels")).where("predicted = 0"))


def within_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail plain counts or lie outside their language's perplexity band."""
    return _without(docs, quality_rules.judged(docs).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, ngram_join.near_duplicates(docs).where("component_id <> doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, decontaminate.leaks(docs, read_table(spark, data_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the documents that are left."""
    return piece_transducer.encode(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
