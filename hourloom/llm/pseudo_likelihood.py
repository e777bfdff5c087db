"""Score documents by masked pseudo-likelihood: the sum over all words of log P(word | left and right context).

P(word | context) = P(class | context) * P(word | class). `window_network` models the first factor, and corpus-wide
word counts determine the classes and the second factor. The network is also trained on the whole corpus, using
iterative parameter mixing (McDonald, Hall and Mann, 2010): in each round, every task trains a replica on a shard of
its documents, and Spark averages the replicas. Every distinct word is counted separately (see `vocabulary`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.tasks import Batches, RaggedArray, map_batches, sum_over_partitions
from hourloom.llm.vocabulary import (
    HEAD_WORDS,
    PADDING_ID,
    Vocabulary,
    WordClasses,
    build_vocabulary,
    decode_batch,
    encode_texts,
)
from hourloom.llm.window_network import CONTEXT_RADIUS, WindowNetwork
from hourloom.scratch import materialize_with_cleanup

_CONTEXT_OFFSETS = np.array(
    [step for step in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if step]
)
_WORDS_PER_STEP = 4096
_MIN_STEPS = 64


class MaskedModel(NamedTuple):
    """A vocabulary, the trained network state, and the encoded corpus that both were fitted on."""

    vocabulary: Vocabulary
    state: np.ndarray
    corpus: DataFrame


def _iter_minibatches(
    inputs: RaggedArray, classes: WordClasses, order: np.ndarray, batch_size: int
) -> Iterator[tuple]:
    """Yield (contexts, target classes) minibatches of words in `order`. Contexts never cross document boundaries."""
    positions = np.arange(len(inputs.values)) + CONTEXT_RADIUS * (inputs.owners() + 1)
    padded = np.full(
        len(positions) + CONTEXT_RADIUS * len(inputs.offsets), PADDING_ID, np.uint16
    )
    padded[positions] = inputs.values
    targets = classes.of_inputs[inputs.values]
    for start in range(0, len(order), batch_size):
        batch_idx = order[start : start + batch_size]
        yield padded.take(positions[batch_idx, None] + _CONTEXT_OFFSETS), targets[
            batch_idx
        ]


def _train_partition(
    shared: Broadcast[WordClasses], state: np.ndarray, batches: Batches
) -> np.ndarray:
    """Train for one pass and return the state multiplied by the word count, with that count appended."""
    classes = shared.value
    network = WindowNetwork(state)
    n_words = 0
    for batch in batches:
        inputs, _ = decode_batch(batch, classes)
        order = np.random.default_rng(n_words).permutation(len(inputs.values))
        for minibatch in _iter_minibatches(
            inputs, classes, order, min(_WORDS_PER_STEP, len(order) // _MIN_STEPS + 1)
        ):
            network.learn(*minibatch)
        n_words += len(order)
    return np.append(network.state.astype(np.float64), 1) * n_words


def train_masked_model(
    docs: DataFrame, head_words: int = HEAD_WORDS, mixes: int = 4, epochs: int = 1
) -> MaskedModel:
    """Build the vocabulary, then train on every word for `epochs` epochs, averaging parameters `mixes` times in each.

    The `head_words` most frequent words are broadcast, and the others are joined to their counts.
    """
    vocabulary = build_vocabulary(docs, head_words)
    corpus = materialize_with_cleanup(docs.sparkSession, encode_texts, docs, vocabulary)
    broadcast_classes = docs.sparkSession.sparkContext.broadcast(vocabulary.classes)
    state = WindowNetwork.untrained(vocabulary.classes.weights).state
    for round_idx in range(epochs * mixes):
        shard = corpus.filter(F.pmod("text_key", F.lit(mixes)) == round_idx % mixes)
        weighted_sum = sum_over_partitions(
            shard, partial(_train_partition, broadcast_classes, state), state.size + 1
        )
        if weighted_sum[-1]:
            state = WindowNetwork(weighted_sum[:-1] / weighted_sum[-1]).state
    broadcast_classes.unpersist()
    return MaskedModel(vocabulary, state, corpus)


def _score_batches(
    shared: Broadcast[tuple[WordClasses, np.ndarray]], batches: Batches
) -> Batches:
    classes, state = shared.value
    network = WindowNetwork(state)
    for batch in batches:
        inputs, word_log_probs = decode_batch(batch, classes)
        minibatches = _iter_minibatches(
            inputs, classes, np.arange(len(inputs.values)), _WORDS_PER_STEP
        )
        class_log_probs = np.concatenate(
            [
                np.zeros(0),
                *[network.log_chances(*minibatch) for minibatch in minibatches],
            ]
        )
        doc_log_probs = (
            RaggedArray(class_log_probs, inputs.offsets).sums() + word_log_probs
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": inputs.lengths,
                "log_likelihood": doc_log_probs,
            }
        )


def _score_encoded(encoded: DataFrame, model: MaskedModel) -> DataFrame:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (model.vocabulary.classes, model.state)
    )
    scorer = partial(_score_batches, broadcast_model)
    scored = map_batches(
        encoded, scorer, "doc_id bigint, n_words bigint, log_likelihood double"
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each text by predicting every word from its left and right context. Words are split on ASCII whitespace.

    Returns one row per input row, including duplicates and null ids, with `doc_id`, `n_words`, the summed
    `log_likelihood` (natural log), and `pseudo_perplexity`, which is lower for text that resembles the training
    corpus. A null or blank text has no words, a log-likelihood of 0 and a null perplexity. Empty input returns no
    rows.
    """
    return _score_encoded(encode_texts(docs, model.vocabulary), model)


def score_training_corpus(model: MaskedModel) -> DataFrame:
    """Compute `score_pseudo_likelihood` for the model's training documents without re-encoding them."""
    return _score_encoded(model.corpus, model)
