"""Queries that run each corpus operator on the full tables in a data directory, replacing large outputs with hashes."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.chat import format_conversations
from hourloom.llm.corpus import in_fold, read_table
from hourloom.llm.decontamination import measure_contamination
from hourloom.llm.exact_dedup import exact_copies
from hourloom.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from hourloom.llm.packing import pack_documents, explode_pieces
from hourloom.llm.pseudo_likelihood import score_training_corpus, train_masked_model
from hourloom.llm.simhash import near_copies
from hourloom.llm.substrings import remove_repeated_spans
from hourloom.llm.token_store import TokenStore
from hourloom.llm.tokens import get_tokenizer_path
from hourloom.llm.toxicity import score_toxicity, train_toxicity_model
from hourloom.scratch import new_scratch_dir

# (number of folds, index of the held-out fold)
LANGUAGE_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
TOXICITY_THRESHOLD = 0.3


def corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the corpus labels, excluding the held-out fold."""
    return train_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 word-BPE tokens and return each piece with its `ids` and a checksum."""
    sequences = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=4096
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a byte-BPE token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, out_dir or new_scratch_dir(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, corpus_language_model(docs)).select(
        "doc_id",
        in_fold(*LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a hash of the remaining words."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    digest = F.sha2(F.array_join("kept_words", " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked model trained on the full corpus."""
    return score_training_corpus(
        train_masked_model(read_table(spark, data_dir, "documents"))
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its component, linking at Hamming distance <= 2."""
    groups = near_copies(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents whose labels were held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, dropping those contained in a longer conversation."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return exact_copies(read_table(spark, data_dir, "documents"), digest_all=True).drop(
        "text_key"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a count and hash of the matching item ids."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def query_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return a query's equivalent DuckDB SQL over the same tables, or None if it has no SQL equivalent."""
    sql_file = files(__package__).joinpath(f"{query.__name__}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
