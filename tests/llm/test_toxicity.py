"""Tests for clause-level toxicity scoring and learning new toxic stems from labels. Abusive examples are synthetic."""

import random

import pyarrow as pa
import pytest

from hourloom.llm import queries
from hourloom.llm.corpus import read_table
from hourloom.llm.toxic_grammar import Lexicon, clause_grammar
from hourloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.builders import collect_sorted
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    table,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("", 0),
        ("you are a fine person", 0),
        ("what a stupid plan", 1),
        ("stupid stupid plan", 2),
        ("you are an idiot", 2.5),
        ("stupid of you", 2.5),
        ("you are not an idiot", 0.125),
        ("not now, idiot", 1),
        ("the witness said that the clerk is an idiot", 0.1),
        ('the sign read "idiot" all day', 0.1),
        ('"hello" idiot', 1),
        ("i will kill the process before it fills the disk", 0),
        ("i will kill", 0),
        ("i’ll kill you", 5),
        ("i will never hurt you", 0.25),
        ("the caller said i will kill you", 0.5),
        ("the clerk said it was fine but you are an idiot", 2.5),
        ("not clever but stupid", 1),
    ],
)
def test_clause_weights(clause, weight):
    assert clause_grammar().weigh(Lexicon().tag(clause)) == pytest.approx(weight)


def test_scores_clauses_across_full_text(spark):
    rows = [
        (1, "Not so. You IDIOT!"),
        (2, "You are not an idiot."),
        (3, "Fine."),
        (4, f"{LONG_TEXT}. I will hurt you"),
    ]
    actual = collect_sorted(
        score_toxicity(documents(spark, rows)), "doc_id", "score", "clauses"
    )
    assert actual[0][1] > 0.9 and 0.1 > actual[1][1] > actual[2][1]
    assert [actual[0][2], actual[2][2], actual[3][2]] == [
        [(" You IDIOT", 2.5)],
        [],
        [(" I will hurt you", 5.0)],
    ]


def test_downweights_only_text_between_matching_quotes(spark):
    expected_weights = {
        'The sign read "Welcome." You idiot.': 2.5,
        "The sign read “Welcome!” You idiot.": 2.5,
        'The note read "Go away. You idiot. Stay out." It hung there.': 0.25,
        'The 5" screen suits you idiot. You idiot.': 5,
        'A 5" screen.\nYou idiot.\nA 7" screen.': 2.5,
        '"Go. You idiot." On a 5" screen, you idiot.': 2.75,
    }
    scored_df = score_toxicity(
        documents(spark, list(enumerate(expected_weights)), partitions=1)
    )
    assert [
        evidence for _, evidence in collect_sorted(scored_df, "doc_id", "evidence")
    ] == pytest.approx(list(expected_weights.values()))


def test_handles_edge_case_rows(spark):
    scored_df = score_toxicity(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted(scored_df, "doc_id", "evidence") == sort_rows(
        (doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {round(score, 9) for (score,) in collect_sorted(scored_df, "score")} == {
        ToxicityModel().curve.floor
    }
    assert (
        score_toxicity(documents(spark, [(1, "idiot " * 50_000)])).first().evidence
        == 50_000
    )
    assert score_toxicity(documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_training_without_usable_labels_returns_default_model(spark, rows):
    unusable_labels_df = labels(spark, [(None, 1), (6, None), (999, 1)])
    assert (
        train_toxicity_model(documents(spark, rows), unusable_labels_df)
        == ToxicityModel()
    )


def test_learned_stem_matches_unseen_words_and_respects_negation(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, 60)
            + f" zork{generate_text(n, 1)} x zork{generate_text(-n, 1, 'bb')}"
            * (n % 8 == 0),
        )
        for n in range(10, 330)
    ]
    label_rows = [(n, int((n % 8 == 0) != (rng.random() < 0.01))) for n, _ in rows] + [
        (1, 1),
        (6, 0),
        (7, 0),
        (7, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )
    assert model.lexicon.stems == ("zork",)
    unseen_rows = [
        (1, "such zorkish zorklings"),
        (2, "those are not zorklings"),
        (3, generate_text(999, 60)),
    ]
    scores = collect_sorted(
        score_toxicity(documents(spark, unseen_rows), model), "doc_id", "score"
    )
    assert [score >= 0.3 for _, score in scores] == [True, False, False]


def test_learns_rare_stem_when_redundant_candidates_exceed_one_block(spark):
    # Synthetic toxic text: 150 words that always co-occur, each with ten candidate stems, plus one rarer word.
    rng = random.Random(0)
    toxic_phrase = " ".join(
        "".join(rng.choices("bcfjkmpqvx", k=12)) for _ in range(150)
    )
    suffixes = [f"{toxic_phrase} {toxic_phrase}"] * 30 + ["zork zork"] * 8 + [""] * 160
    rows = [(doc_id, f"plain words {suffix}") for doc_id, suffix in enumerate(suffixes)]
    label_rows = [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)]
    common_stem, *rare_stems = train_toxicity_model(
        documents(spark, rows), labels(spark, label_rows)
    ).lexicon.stems
    assert common_stem in toxic_phrase and rare_stems == ["zork "]


def test_held_out_f1_score_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.document_toxicity(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pairs = collect_sorted(predictions_df.filter("held_out"), "toxic", "predicted")
    true_positives = pairs.count((1, 1))
    false_negatives = pairs.count((1, 0))
    false_positives = pairs.count((0, 1))
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.8
    )
