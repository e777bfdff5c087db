"""Substring deduplication: remove passages seen in earlier documents by compacting the corpus's De Bruijn graph.

1. Treat each sequence of k words as an edge, and find the repeated edges with `kmers`.
2. Compact their nonbranching paths with a self-join on nodes, so a passage of any length becomes one row.
3. Locate each path in each document by its first edge, since any walk through that edge follows the entire path.
4. Read back the words at those positions, and treat spans as equal only if their SHA-256 digests match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.llm.corpus import broadcast_if_small, select_texts
from hourloom.llm.kmers import BUCKET_BYTES, find_repeated_edges
from hourloom.llm.text import (
    SPACES,
    count_covered_words,
    remove_spans,
    merge_spans,
    span,
    words,
)
from hourloom.operators.joins import skew_join, with_group_aggregates
from hourloom.scratch import materialize, materialize_with_cleanup
from hourloom.session import default_settings

# Each step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _with_doc_number(docs: DataFrame) -> DataFrame:
    """Add `doc`, a surrogate key per distinct id and text. Reuse ids if unique and non-null: they compress better."""
    texts = select_texts(docs)
    n_rows, n_ids = texts.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return texts.withColumn(
        "doc", F.col("doc_id") if n_rows == n_ids else F.xxhash64("doc_id", "text")
    )


def compact_paths(occurrences: DataFrame) -> DataFrame:
    """Compact `find_repeated_edges` output into maximal nonbranching paths, each with its first `edge` and `n_edges`.

    A node with incoming and outgoing edges of the same colour is internal to a path, so the unmatched rows of the
    join are the path endpoints. A path's edges have consecutive source positions, so its two endpoints are adjacent
    when sorted by position within the source document.
    """
    edges = occurrences.filter(F.col("tail").isNotNull())
    outgoing = edges.select("doc", "position", F.col("tail").alias("colour"), "edge")
    incoming = edges.select(
        "doc",
        (F.col("position") + 1).alias("position"),
        F.col("head").alias("colour"),
        F.lit(True).alias("entered"),
    )
    endpoints = outgoing.join(incoming, ["doc", "position", "colour"], "full").filter(
        F.isnull("edge") | F.isnull("entered")
    )
    position_window = Window.partitionBy("doc").orderBy(
        "position", F.col("edge").isNotNull()
    )
    n_edges = F.lead("position").over(position_window) - F.col("position")
    return endpoints.select("edge", n_edges.alias("n_edges")).filter(
        F.col("edge").isNotNull()
    )


def _with_spans(walks: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join the materialized `spans` to each document as an array. A document has at most one span per word."""
    spans_by_doc = spans.groupBy("doc").agg(F.collect_set("span").alias("spans"))
    return skew_join(
        walks, broadcast_if_small(spans_by_doc, spans.count()), ["doc"], how
    )


def _find_repeated_spans(walks: DataFrame, k: int, bucket_bytes: int) -> DataFrame:
    """Return each (`doc`, `span`) whose exact word sequence also occurs in a document with a smaller id."""
    occurrences = find_repeated_edges(walks, k, bucket_bytes)
    paths = materialize(compact_paths(occurrences))
    path_occurrences = skew_join(
        occurrences, broadcast_if_small(paths, paths.count()), ["edge"], "inner"
    )
    path_span = span(F.col("position"), F.col("position") + F.col("n_edges") + k - 1)
    docs_with_spans = _with_spans(
        walks,
        materialize(path_occurrences.select("doc", path_span.alias("span"))),
        "inner",
    )

    docs_with_words = docs_with_spans.select(
        "doc", "doc_id", "spans", words("text", SPACES).alias("words")
    )
    passage = F.slice(
        "words", F.col("span.start") + 1, F.col("span.end") - F.col("span.start")
    )
    digest = F.unhex(F.sha2(F.array_join(passage, " "), 256))
    hashed_spans = docs_with_words.withColumn("span", F.explode("spans")).select(
        "doc", "doc_id", "span", digest.alias("digest")
    )
    spans_with_owner = with_group_aggregates(
        hashed_spans, ["digest"], owner=F.min("doc_id")
    )
    return spans_with_owner.filter(F.col("doc_id") > F.col("owner")).select(
        "doc", "span"
    )


def remove_repeated_spans(
    docs: DataFrame, window_words: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    Returns one row per input row, with `doc_id`, `n_words`, the `removed` word spans, their total word count
    `n_removed`, and the remaining content as both `text` and `kept_words`.

    Texts are never truncated. Null texts are treated as empty, and texts shorter than a window are unchanged.
    Repeats within a document, or between rows with the same id, are ignored. Rows with a null id neither lose words
    nor cause removals elsewhere. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    with default_settings(docs.sparkSession, _LOW_DISK_CONF):
        walks = _with_doc_number(docs)
        repeated_spans = materialize_with_cleanup(
            docs.sparkSession, _find_repeated_spans, walks, window_words, bucket_bytes
        )
    docs_with_spans = _with_spans(walks, repeated_spans, "left")
    cleaned = docs_with_spans.withColumn(
        "removed", merge_spans(F.coalesce("spans", F.array()))
    ).select(
        "doc_id",
        "removed",
        count_covered_words("removed").alias("n_removed"),
        remove_spans(F.col("text"), F.col("removed"), SPACES).alias("text"),
    )
    docs_with_words = cleaned.withColumn("kept_words", words("text", SPACES))
    return docs_with_words.withColumn(
        "n_words", F.size("kept_words") + F.col("n_removed")
    )
