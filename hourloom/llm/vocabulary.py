"""Compute exact word counts for a corpus and use them to encode texts for `window_network`.

The count table has one row per distinct word, so it grows with the corpus. Only the head (the most frequent words) is
broadcast. All other words are looked up with a join, so the head size never affects a word's probability.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import select_texts
from hourloom.llm.tasks import (
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
    split_words,
)
from hourloom.llm.window_network import NUM_CLASSES, NUM_INPUTS
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize

# Reserved input id, never assigned to a word.
PADDING_ID = NUM_INPUTS - 1
HEAD_WORDS = 2**18

# How many of the most frequent words get a dedicated class and a dedicated embedding, respectively.
_DEDICATED_CLASSES = NUM_CLASSES // 2
_DEDICATED_INPUTS = _DEDICATED_CLASSES + PADDING_ID - NUM_CLASSES
_UNSEEN_COUNT = 0.5
_EMPTY_CLASS_COUNT = 1e-6
_ENCODED_SCHEMA = "doc_id bigint, text_key bigint, inputs binary, head_share double, rare_words array<string>"


class WordClasses(NamedTuple):
    """Class lookups by input id and by distinct word count (`counts`, ascending), plus the weight of each class."""

    of_inputs: np.ndarray
    counts: np.ndarray
    of_counts: np.ndarray
    weights: np.ndarray
    unseen_weight: int

    @classmethod
    def of(cls, counts: np.ndarray, n_words: np.ndarray) -> WordClasses:
        """Assign half the classes to the most frequent words, and split the rest into bins of equal total frequency.

        `counts` is descending, and `n_words` holds the number of words with each count. A word too rare for a
        dedicated embedding uses that of its class, which is determined by its count. Unseen words share the class
        of singletons (words seen once) and have the same total weight, as in Good-Turing smoothing.
        """
        unseen_weight = int(n_words[counts == 1].sum()) + 1
        n_embedded = np.diff(np.minimum(lengths_to_offsets(n_words), _DEDICATED_INPUTS))
        embedded_counts = np.pad(
            np.repeat(counts, n_embedded), (0, _DEDICATED_INPUTS - n_embedded.sum())
        )
        token_counts = np.concatenate(
            [embedded_counts, counts * (n_words - n_embedded)]
        )
        cumulative_counts = lengths_to_offsets(token_counts[_DEDICATED_CLASSES:])
        bins = _DEDICATED_CLASSES + cumulative_counts[:-1] * (
            NUM_CLASSES - _DEDICATED_CLASSES
        ) // (cumulative_counts[-1] + 1)
        classes = np.concatenate([np.arange(_DEDICATED_CLASSES), bins]).astype(np.uint8)
        weights = np.bincount(classes, token_counts, NUM_CLASSES)
        weights[classes[-1]] += unseen_weight
        class_by_input = np.concatenate(
            [np.arange(NUM_CLASSES), classes[_DEDICATED_CLASSES:_DEDICATED_INPUTS]]
        ).astype(np.uint8)
        counts = np.append(counts, 0)[::-1]
        class_by_count = np.append(classes[_DEDICATED_INPUTS:], classes[-1])[::-1]
        return cls(
            class_by_input,
            counts,
            class_by_count,
            np.maximum(weights, _EMPTY_CLASS_COUNT),
            unseen_weight,
        )

    def by_count(self, counts: np.ndarray) -> np.ndarray:
        """Look up input ids by count for words without a dedicated embedding. These ids equal their class ids."""
        return self.of_counts[np.searchsorted(self.counts, counts)].astype(np.uint16)

    def log_shares(self, input_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log P(word | class). An unseen word is half as likely as one seen once."""
        return np.log(
            np.maximum(counts, _UNSEEN_COUNT) / self.weights[self.of_inputs[input_ids]]
        )


class FrequentWords(NamedTuple):
    """The most frequent words, each with its input id and log P(word | class)."""

    words: pa.Array
    inputs: np.ndarray
    log_shares: np.ndarray


class Vocabulary(NamedTuple):
    """A corpus vocabulary. `table` holds every distinct `word` with its `count`."""

    table: DataFrame
    head: FrequentWords
    classes: WordClasses


def _count_batches(batches: Batches) -> Batches:
    for batch in batches:
        words, codes = split_words(batch["text"])
        yield pa.record_batch(
            {"word": words, "count": np.bincount(codes.values, minlength=len(words))}
        )


def build_vocabulary(docs: DataFrame, head_words: int = HEAD_WORDS) -> Vocabulary:
    """Count all words by exact spelling, keeping at most `head_words` of the most frequent in the head."""
    if head_words < _DEDICATED_INPUTS:
        raise ValueError(f"the head needs room for at least {_DEDICATED_INPUTS} words")
    partial_counts = map_batches(
        select_texts(docs).select("text"), _count_batches, "word string, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("n_words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    n_words = histogram["n_words"].to_numpy()
    classes = WordClasses.of(counts, n_words)

    min_count = int(counts[np.cumsum(n_words) >= head_words].max(initial=0))
    top_words = (
        word_counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(head_words)
        .toArrow()
    )
    top_counts = top_words["count"].to_numpy()
    input_ids = classes.by_count(top_counts)
    input_ids[:_DEDICATED_INPUTS] = np.r_[:_DEDICATED_CLASSES, NUM_CLASSES:PADDING_ID][
        : len(input_ids)
    ]
    head = FrequentWords(
        top_words["word"].combine_chunks(),
        input_ids,
        classes.log_shares(input_ids, top_counts),
    )
    return Vocabulary(word_counts, head, classes)


def _encode_batches(shared: Broadcast[FrequentWords], batches: Batches) -> Batches:
    head = shared.value
    input_ids = np.append(head.inputs, np.uint16(PADDING_ID))
    log_probs = np.append(head.log_shares, 0)
    for batch in batches:
        words, codes = split_words(batch["text"])
        ranks = pc.index_in(words, head.words).fill_null(-1).to_numpy()[codes.values]
        rare_indices = np.flatnonzero(ranks < 0)
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, codes.offsets),
            words.take(codes.values[rare_indices]),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "inputs": RaggedArray(input_ids[ranks], codes.offsets).to_binary(),
                "head_share": RaggedArray(log_probs[ranks], codes.offsets).sums(),
                "rare_words": rare_words,
            }
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and `text_key`, with its words encoded for `decode_batch`.

    A word outside the head gets a PADDING_ID placeholder in `inputs` and its count in `rare_counts` (0 if unseen).
    """
    encoder = partial(
        _encode_batches, docs.sparkSession.sparkContext.broadcast(vocabulary.head)
    )
    encoded = map_batches(
        select_texts(docs).withColumn("text_key", F.xxhash64("text")),
        encoder,
        _ENCODED_SCHEMA,
    )
    # Materialize so that both sides of the join below see the same row ids.
    indexed_docs = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = indexed_docs.select(
        "row", F.posexplode("rare_words").alias("place", "word")
    )
    position_and_count = F.struct("place", F.coalesce("count", F.lit(0)).alias("count"))
    ordered_counts = F.sort_array(F.collect_list(position_and_count))["count"].alias(
        "rare_counts"
    )
    rare_counts = (
        skew_join(rare_words, vocabulary.table, ["word"])
        .groupBy("row")
        .agg(ordered_counts)
    )
    return indexed_docs.drop("rare_words").join(rare_counts, "row", "left").drop("row")


def decode_batch(
    batch: pa.RecordBatch, classes: WordClasses
) -> tuple[RaggedArray, np.ndarray]:
    """Decode a batch from `encode_texts` into each row's input ids and its sum of log P(word | class)."""
    packed = RaggedArray.of_bytes(batch["inputs"])
    rare_counts = batch["rare_counts"]
    counts = rare_counts.flatten().to_numpy()
    lengths = rare_counts.value_lengths().fill_null(0).to_numpy()
    input_ids = packed.values.copy().view(np.uint16)
    rare_input_ids = classes.by_count(counts)
    input_ids[input_ids == PADDING_ID] = rare_input_ids
    rare_log_probs = RaggedArray(
        classes.log_shares(rare_input_ids, counts), lengths_to_offsets(lengths)
    ).sums()
    return (
        RaggedArray(input_ids, packed.offsets // input_ids.itemsize),
        batch["head_share"].to_numpy() + rare_log_probs,
    )
