"""Detect and remove benchmark passages in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, and documents are scanned without a shuffle. A
short anchor hash at each word filters out nearly all positions, the rest are looked up in the set, and each match
is verified word by word. Only matches are shuffled, keyed by document, so a very common passage does not become a
hot key. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    wrap_rows_with_key,
    select_texts,
)
from hourloom.llm.text import (
    SPACES_AND_PUNCTUATION,
    ascii_lower,
    count_covered_words,
    remove_spans,
    merge_spans,
    span,
    text_key,
    sanitize_text,
    words,
)
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
_ANCHOR_WORDS = 4


def _normalize_words(text: Column) -> Column:
    return words(ascii_lower(text), SPACES_AND_PUNCTUATION).alias("words")


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct word `window` with the benchmark `items` that contain it.

    An item shorter than `window_words` forms a single window.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), _normalize_words(sanitize_text())
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    )
    windows = items.filter(F.size("words") > 0).withColumn("start", starts)
    window = F.slice("words", F.col("start"), window_words).alias("window")
    return windows.groupBy(window).agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )


def _scan(texts: DataFrame, windows: DataFrame, anchor_words: int) -> DataFrame:
    """Return a row with `span` and `items` for every window match, and at least one row per document."""
    position = F.col("position")
    length = F.col("length")
    anchors = windows.select(
        F.xxhash64(F.slice("window", 1, anchor_words)).alias("anchor"),
        F.size("window").alias("length"),
    ).distinct()
    hashed_windows = windows.select(
        F.xxhash64("window").alias("hash"), "window", "items"
    )
    is_first = F.coalesce(position, F.lit(0)) == 0
    candidate = F.slice("words", position + 1, length)
    is_match = candidate == F.col("window")
    return (
        texts.select(
            "doc_id", text_key().alias("text_key"), _normalize_words(F.col("text"))
        )
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("anchor", F.xxhash64(F.slice("words", position + 1, anchor_words)))
        .join(F.broadcast(anchors), "anchor", "left")
        .filter(length.isNotNull() | is_first)
        .withColumn("hash", F.xxhash64(candidate))
        .join(F.broadcast(hashed_windows), "hash", "left")
        .filter(is_match | is_first)
        .select(
            *DOC_KEY,
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, span(position, position + F.size("window"))).alias("span"),
            F.when(is_match, F.col("items")).alias("items"),
        )
    )


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Split the windows into shards small enough to broadcast, and scan the texts once per shard."""
    windows = materialize(windows)
    strings = F.concat("window", "items")
    row_bytes = 64 + 16 * F.size(strings) + F.octet_length(F.array_join(strings, ""))
    total_bytes, min_length = windows.agg(
        F.sum(row_bytes), F.min(F.size("window"))
    ).first()
    n_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    anchor_words = min(min_length or 1, _ANCHOR_WORDS)
    shards = [
        windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_shards)) == shard)
        for shard in range(n_shards)
    ]
    return reduce(
        DataFrame.union,
        [materialize(_scan(texts, shard, anchor_words)) for shard in shards],
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Measure how much of each document overlaps word windows of the `benchmark` (`item_id`, `text`).

    Text is split into words on non-alphanumeric ASCII characters, with A to Z lower-cased. The result has
    `doc_id`, `text_key`, `n_words`, the matched words as `spans`, their count `n_hit`, the sorted `item_ids` as
    strings, and `contaminated`, which is true if any words match and they make up at least `min_percent` of the
    document.

    Texts are never truncated. A null text has no words, and an item without words matches nothing. An item with a
    null id can match but is omitted from `item_ids`. Rows with the same id and text count as one document, and a
    null id is treated like any other id. An empty benchmark marks all documents as clean, and empty input returns
    no rows.
    """
    matches = _find_window_matches(
        select_texts(docs),
        build_benchmark_windows(benchmark, window_words),
        broadcast_bytes,
    )
    doc_matches = matches.groupBy(*DOC_KEY, "n_words").agg(
        merge_spans(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return doc_matches.withColumn("n_hit", count_covered_words("spans")).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop documents flagged in the `measure_contamination` report, leaving the other rows unchanged."""
    flagged_keys = materialize(report.filter("contaminated").select(*DOC_KEY))
    flagged_keys = broadcast_if_small(flagged_keys, flagged_keys.count())
    return skew_join(
        wrap_rows_with_key(docs), flagged_keys, DOC_KEY, "left_anti", nulls_match=True
    ).select("row.*")


def remove_benchmark_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return all rows, with the spans matched in the `measure_contamination` report removed from `text`."""
    matched_spans = materialize(
        report.filter(F.col("n_hit") > 0).select(*DOC_KEY, "spans")
    )
    matched_spans = broadcast_if_small(
        matched_spans, matched_spans.select(F.explode("spans")).count()
    )
    joined = skew_join(
        wrap_rows_with_key(docs), matched_spans, DOC_KEY, nulls_match=True
    )
    cleaned_text = remove_spans(
        F.col("row.text"), F.col("spans"), SPACES_AND_PUNCTUATION
    )
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
