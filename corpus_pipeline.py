"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The four filter stages return
rows unchanged, with all their columns. All five stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.llm.corpus import read_table
from hourloom.llm.decontamination import measure_contamination, drop_contaminated
from hourloom.llm.exact_dedup import drop_exact_copies
from hourloom.llm.language import filter_by_language
from hourloom.llm.queries import corpus_language_model, training_pieces
from hourloom.llm.simhash import drop_near_copies
from hourloom.scratch import materialize_with_cleanup


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two of the corpus's languages."""
    return filter_by_language(docs, corpus_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of texts connected by SimHash distances of up to two bits."""
    return drop_near_copies(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have at least 5% of their words in passages from the benchmark table."""
    return drop_contaminated(
        docs, measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 4,096 tokens and return each piece with its position and token ids."""
    return training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, stage, spark, docs, sf_dir)
    return docs
