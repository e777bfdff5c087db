"""Tests that the masked model is normalized, uses bidirectional context and ranks held-out text above shuffled text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from hourloom.llm import queries
from hourloom.llm.pseudo_likelihood import (
    score_pseudo_likelihood,
    score_training_corpus,
    train_masked_model,
)
from hourloom.llm.vocabulary import build_vocabulary
from hourloom.llm.window_network import NUM_CLASSES, NUM_INPUTS, WindowNetwork
from tests.builders import collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, split_words


def generate_markov_text(seed, n_words=200):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 30]
    while len(word_ids) < n_words:
        word_ids.append((7 * word_ids[-1] + rng.choice([1, 2])) % 30)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def lookup_words(vocabulary, words):
    """Return input IDs, classes and within-class log probabilities. Words must be in the vocabulary head or unseen."""
    head = vocabulary.head
    classes = vocabulary.classes
    counts = dict(vocabulary.table.collect())
    input_id_by_word = dict(zip(head.words.to_pylist(), head.inputs))
    input_ids = [input_id_by_word.get(word, classes.of_counts[0]) for word in words]
    class_ids = classes.of_inputs[input_ids]
    return (
        input_ids,
        class_ids,
        np.log([counts.get(word, 0.5) for word in words] / classes.weights[class_ids]),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [(n, generate_markov_text(n)) for n in range(150)])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(
        rng.normal(0, 0.3, WindowNetwork.untrained(np.ones(NUM_CLASSES)).state.shape)
    )
    batch = rng.integers(0, 9, (50, 4)), rng.integers(0, NUM_CLASSES, 50)
    gradient = network.gradient(*batch)
    for index in rng.choice(np.flatnonzero(abs(gradient) > 0.1), 200):
        losses = []
        for step in (0.01, -0.01):
            perturbed = WindowNetwork(network.state)
            perturbed.state[0, index] += step
            losses.append(-perturbed.log_chances(*batch).sum())
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(
            gradient[index], rel=0.02
        )


@pytest.mark.parametrize("side", range(4))
def test_learns_to_predict_masked_word_from_each_context_position(side):
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(np.ones(NUM_CLASSES))
    for contexts in rng.integers(0, 8, (100, 64, 4)):
        network.learn(contexts, 30 * contexts[:, side])
    eval_contexts = rng.integers(0, 8, (200, 4))
    assert network.log_chances(
        eval_contexts, 30 * eval_contexts[:, side]
    ).mean() > math.log(0.9)


def test_word_probabilities_sum_to_one(model):
    class_log_probs = WindowNetwork(model.state).log_chances(
        np.tile([0, 1, 2, 3], (NUM_CLASSES, 1)), np.arange(NUM_CLASSES)
    )
    head = model.vocabulary.head
    classes = model.vocabulary.classes
    word_log_probs = class_log_probs[classes.of_inputs[head.inputs]] + head.log_shares
    unseen_prob = (np.exp(class_log_probs) * classes.unseen_weight / classes.weights)[
        classes.of_counts[0]
    ]
    assert np.exp(word_log_probs).sum() + unseen_prob == pytest.approx(1, abs=1e-4)


def test_score_equals_sum_of_masked_word_log_probabilities(spark, model):
    rows = [
        (1, generate_markov_text(900, 30)),
        (2, "w3"),
        (3, ""),
        (4, "w1 never-seen w2"),
    ]
    vocabulary = model.vocabulary
    network = WindowNetwork(model.state)
    expected = []
    for _, text in rows:
        input_ids, class_ids, in_class_log_probs = lookup_words(
            vocabulary, split_words(text)
        )
        input_ids, log_likelihood = [NUM_INPUTS - 1] * 2 + input_ids + [
            NUM_INPUTS - 1
        ] * 2, 0
        for i, in_class_log_prob in enumerate(in_class_log_probs):
            context = np.array([input_ids[i : i + 2] + input_ids[i + 3 : i + 5]])
            log_likelihood += (
                network.log_chances(context, class_ids[[i]])[0] + in_class_log_prob
            )
        expected.append(log_likelihood)
    actual = collect_sorted(
        score_pseudo_likelihood(documents(spark, rows, partitions=1), model),
        "doc_id",
        "log_likelihood",
    )
    assert [log_likelihood for _, log_likelihood in actual] == pytest.approx(
        expected, rel=1e-4
    )


def test_out_of_vocabulary_words_do_not_collide_with_known_words(spark):
    trained_model = train_masked_model(
        documents(spark, [(n, f"seen{n} " * (1 + n % 5)) for n in range(5000)]), mixes=1
    )
    scored_df = score_pseudo_likelihood(
        documents(spark, [(n, f"unseen{n}") for n in range(5000)]), trained_model
    )
    scores = [score for (score,) in collect_sorted(scored_df, "log_likelihood")]
    assert len(scores) == 5000 and max(scores) == pytest.approx(min(scores), abs=1e-4)


def test_tail_words_keep_exact_counts(cluster_like):
    words = [f"w{n}" for n in range(2 * NUM_INPUTS) for _ in range(1 + n % 7)]
    random.Random(0).shuffle(words)
    docs = documents(cluster_like, [(n, " ".join(words[n::50])) for n in range(50)])
    trained_model = train_masked_model(docs, head_words=NUM_INPUTS, mixes=1)
    assert len(trained_model.vocabulary.head.words) == NUM_INPUTS
    assert dict(trained_model.vocabulary.table.collect()) == Counter(words)
    assert (
        trained_model.vocabulary.classes.unseen_weight
        == list(Counter(words).values()).count(1) + 1
    )

    full_vocab = build_vocabulary(docs, head_words=2 * NUM_INPUTS)
    class_prob_sums = np.bincount(
        full_vocab.classes.of_inputs[full_vocab.head.inputs],
        np.exp(full_vocab.head.log_shares),
    )
    unseen_class = full_vocab.classes.of_counts[0]
    class_prob_sums[unseen_class] += (
        full_vocab.classes.unseen_weight / full_vocab.classes.weights[unseen_class]
    )
    assert class_prob_sums[class_prob_sums > 0] == pytest.approx(1)
    join_scores = collect_sorted(
        score_training_corpus(trained_model), "doc_id", "log_likelihood"
    )
    broadcast_scores = collect_sorted(
        score_pseudo_likelihood(docs, trained_model._replace(vocabulary=full_vocab)),
        "doc_id",
        "log_likelihood",
    )
    assert dict(join_scores) == pytest.approx(dict(broadcast_scores))


def test_perplexity_increases_from_held_out_to_shuffled_to_unknown_words(spark, model):
    words = split_words(generate_markov_text(901))
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, 200))),
        (3, "x ".join(words)),
    ]
    scored_df = score_pseudo_likelihood(documents(spark, rows), model)
    (_, held_out_ppl), (_, shuffled_ppl), (_, unknown_ppl) = collect_sorted(
        scored_df, "doc_id", "pseudo_perplexity"
    )
    assert held_out_ppl < 3 and 30 < shuffled_ppl < unknown_ppl


@pytest.mark.parametrize("training", [[], EDGE_CASE_ROWS])
def test_handles_edge_case_rows(spark, training):
    trained_model = train_masked_model(
        documents(spark, training), head_words=NUM_INPUTS, mixes=2
    )
    scored_rows = score_pseudo_likelihood(
        documents(spark, EDGE_CASE_ROWS), trained_model
    ).collect()
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        1 < row.pseudo_perplexity < math.inf if row.n_words else row[2:] == (0, None)
        for row in scored_rows
    )
    assert score_pseudo_likelihood(documents(spark, []), trained_model).collect() == []


def test_scores_every_sample_document(spark, sample_dir):
    scored_df = queries.document_likelihoods(spark, sample_dir).filter(
        "log_likelihood < 0"
    )
    assert (
        scored_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
