"""Tests for language identification accuracy on held-out text and flagging of ambiguous predictions."""

import numpy as np
import pytest

from hourloom.llm import queries
from hourloom.llm.corpus import in_fold, read_table
from hourloom.llm.language import (
    LanguageModel,
    build_codebook,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sort_rows,
    labelled_documents,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (n, generate_text(n, 80, LANGUAGES[n % 4]), LANGUAGES[n % 4]) for n in range(200)
]
TRAINING_ROWS += [
    (None, generate_text(0, 80), "aa"),
    (300, generate_text(1, 80), None),
    (301, None, "zz"),
    (302, "123", "zz"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        labelled_documents(spark, TRAINING_ROWS), sample_docs=160
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 12)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codebook = build_codebook(n_languages)
    assert (
        min((a != b).sum() for i, a in enumerate(codebook) for b in codebook[:i])
        >= distance
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = build_codebook(4)
    uniform_model = LanguageModel(LANGUAGES, codebook, None, np.full((4, 7), 1 / 7))
    for language_index, codeword in enumerate(codebook):
        assert set(
            uniform_model.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
        ) == {language_index}

    flipped_bits = np.flatnonzero(codebook[0] != codebook[1])[:3]
    margins = 3 * codebook[:1]
    reliability = uniform_model.reliability.copy()
    margins[0, flipped_bits] *= -1
    reliability[0] = np.where(np.isin(np.arange(7), flipped_bits), 0, 1 / 4)
    assert uniform_model.decode(margins).argmax() == 1
    assert (
        LanguageModel(LANGUAGES, codebook, None, reliability).decode(margins).argmax()
        == 0
    )


def test_classifies_short_unseen_texts_and_uses_full_text_of_long_documents(
    spark, model
):
    rows = [(n, generate_text(n, 4, LANGUAGES[n % 4])) for n in range(1000, 1100)]
    rows.append(
        (2001, f"{generate_text(0, 3000, 'aa')} {generate_text(0, 30_000, 'bb')}")
    )
    assert model.languages == LANGUAGES
    predictions = collect_sorted(
        identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
    )
    assert predictions == [(n, LANGUAGES[n % 4]) for n, _ in rows]


def test_predictions_are_robust_to_case_digits_and_punctuation(spark, model):
    rows = [
        (n, generate_text(n, 30, LANGUAGES[n]).upper().replace(" ", "!!!### 1234 "))
        for n in range(4)
    ]
    confident_df = identify_languages(documents(spark, rows), model).filter(
        "score > 0.9"
    )
    assert collect_sorted(confident_df, "doc_id", "lang_pred") == list(
        enumerate(LANGUAGES)
    )


def test_rejects_sample_size_below_language_count(spark):
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(labelled_documents(spark, TRAINING_ROWS), sample_docs=3)


def test_flags_evenly_mixed_languages_as_ambiguous(spark, model):
    rows = [
        (
            n_aa_words,
            f"{generate_text(1, n_aa_words, 'aa')} {generate_text(2, 400 - n_aa_words, 'bb')}",
        )
        for n_aa_words in range(401)
    ]
    ambiguous_rows = (
        identify_languages(documents(spark, rows), model).filter("ambiguous").collect()
    )
    assert ambiguous_rows and all(
        100 < row.doc_id < 300 and {row.lang_pred, row.runner_up} == {"aa", "bb"}
        for row in ambiguous_rows
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = identify_languages(docs, model).collect()
    has_letter = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(has_letter)
    for row in predictions:
        assert (
            0 < row.score <= 1
            if row.lang_pred != "und"
            else (row.score, row.ambiguous) == (0, True)
        )

    filtered_df = filter_by_language(docs, model, min_lead=0)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(docs) if any(map(str.isalpha, row[1] or ""))
    ]
    assert filter_by_language(docs.filter("doc_id != 8"), model, ["dd"]).isEmpty()


@pytest.mark.parametrize(
    ("training", "verdict"), [([], ("und", 0.0)), (TRAINING_ROWS[:1], ("aa", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, training, verdict):
    trained_model = train_language_model(labelled_documents(spark, training))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "text")]), trained_model)
    ) == [(1, *verdict, None, False)]
    assert identify_languages(documents(spark, []), trained_model).collect() == []


def test_model_is_independent_of_held_out_documents_and_partitioning(spark):
    docs = labelled_documents(spark, TRAINING_ROWS)
    expected_model = train_language_model(docs.filter(~in_fold(5, 0)).repartition(7))
    assert np.array_equal(
        queries.corpus_language_model(docs).weights, expected_model.weights
    )


def test_duplicate_texts_do_not_skew_training_sample(spark, model):
    duplicate_rows = [(n, *TRAINING_ROWS[1][1:]) for n in range(1000, 6000)]
    trained_model = train_language_model(
        labelled_documents(spark, TRAINING_ROWS + duplicate_rows), sample_docs=160
    )
    assert trained_model.languages == LANGUAGES and np.array_equal(
        trained_model.weights, model.weights
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    pairs = collect_sorted(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        len(pairs) > 100
        and np.mean([label == prediction for label, prediction in pairs]) >= 0.97
    )
