"""Score toxicity from the clauses matched by a weighted finite-state grammar (see `toxic_grammar`).

A document's evidence is the sum of its clause weights, and a calibration curve maps evidence and length to a score.
Training on labelled documents learns additional abusive word stems, in any language, and fits the curve.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import select_texts
from hourloom.llm.tasks import Batches, RaggedArray, map_batches, lengths_to_offsets
from hourloom.llm.toxic_grammar import (
    CLAUSE_END_PATTERN,
    QUOTATION_MARKS,
    WORD_PATTERN,
    Lexicon,
    clause_grammar,
    pair_quotes,
)
from hourloom.scratch import materialize
from hourloom.session import get_shuffle_partitions

SHORTEST_STEM, LONGEST_STEM = 3, 12
# Minimum log-likelihood gain required to learn a stem. A gain this large rarely occurs by chance.
MIN_GAIN = 8.0

_CLAUSE_TYPE = pa.struct([("text", pa.string()), ("weight", pa.float64())])
_MATCH_SCHEMA = "doc_id bigint, n_chars int, evidence double, clauses array<struct<text:string,weight:double>>"

Numbers = TypeVar("Numbers", Column, np.ndarray)


class CalibrationCurve(NamedTuple):
    """Models the odds as a product of powers of evidence and length. A text without evidence scores `floor`."""

    intercept: float = 0.0
    evidence_power: float = 3.0
    length_power: float = -2.0
    floor: float = 0.04

    def score(self, evidence: Numbers, n_chars: Numbers) -> Numbers:
        """Return the probability that a text is toxic."""
        odds = (
            math.exp(self.intercept)
            * evidence**self.evidence_power
            * (1 + n_chars / 1000) ** self.length_power
        )
        return 1 - (1 - self.floor) / (1 + odds)

    def likelihood(
        self, evidence: Numbers, n_chars: Numbers, toxic: Numbers
    ) -> Numbers:
        """Return the likelihood of the `toxic` label, allowing for some label noise."""
        score = (1 - self.floor) * self.score(evidence, n_chars)
        return toxic * score + (1 - toxic) * (1 - score)

    def fit(
        self, evidence: np.ndarray, n_chars: np.ndarray, toxic: np.ndarray
    ) -> CalibrationCurve:
        """Fit a logistic regression with this curve as the prior, so that small samples stay close to it."""
        matched = evidence > 0
        features = np.stack(
            [
                np.ones(matched.sum()),
                np.log(evidence[matched]),
                np.log1p(n_chars[matched] / 1000),
            ]
        )
        # Using an upper bound on the Hessian guarantees that updates never overshoot.
        inverse_hessian_bound = np.linalg.inv(features @ features.T / 4 + np.eye(3))
        coefficients = prior = np.array(self[:3])
        for _ in range(500):
            errors = (1 + np.tanh(coefficients @ features / 2)) / 2 - toxic[matched]
            coefficients = coefficients - inverse_hessian_bound @ (
                features @ errors + coefficients - prior
            )
        intercept, evidence_power, length_power = coefficients.tolist()
        floor = (toxic[~matched].sum() + 1) / ((~matched).sum() + 1 / self.floor)
        return CalibrationCurve(
            intercept, max(evidence_power, 0.5), length_power, float(floor)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibration curve. The defaults detect English abuse and threats without training."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    curve: CalibrationCurve = CalibrationCurve()


class _Clauses(NamedTuple):
    """Clause texts, each with its source row index in the batch (`owners`) and `marks_ahead` for `pair_quotes`."""

    texts: pa.Array
    owners: np.ndarray
    marks_ahead: np.ndarray


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.indices_nonzero(pc.match_substring_regex(pc.utf8_lower(texts), pattern))
        .to_numpy()
        .astype(np.int64)
    )


def _extract_candidate_clauses(texts: pa.Array, trigger_pattern: str) -> _Clauses:
    """Prefilter to clauses with an abusive or violent word, since the grammar cannot accept any others."""
    lines = pc.split_pattern(texts, "\n")
    candidate_line_indices = _find_matching_indices(lines.values, trigger_pattern)
    clauses = pc.split_pattern_regex(
        lines.values.take(candidate_line_indices), CLAUSE_END_PATTERN
    )
    matches = _find_matching_indices(clauses.values, trigger_pattern)
    parent_lines = pc.list_parent_indices(clauses).to_numpy()[matches]

    quote_offsets = lengths_to_offsets(
        pc.count_substring_regex(clauses.values, f"[{QUOTATION_MARKS}]").to_numpy()
    )
    line_quote_offsets = quote_offsets[clauses.offsets.to_numpy()]
    paired_ends = line_quote_offsets[1:] - np.diff(line_quote_offsets) % 2
    row_indices = pc.list_parent_indices(lines).to_numpy()[
        candidate_line_indices[parent_lines]
    ]
    return _Clauses(
        clauses.values.take(matches),
        row_indices,
        np.maximum(paired_ends[parent_lines] - quote_offsets[matches], 0),
    )


def match_clauses(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's `n_chars`, the `clauses` matched by the grammar, and their total weight as `evidence`."""

    def match_batches(batches: Batches) -> Batches:
        grammar = clause_grammar()
        trigger_pattern = lexicon.trigger_pattern()
        for batch in batches:
            texts, row_indices, marks_ahead = _extract_candidate_clauses(
                batch["text"], trigger_pattern
            )
            tag_sequences = map(
                pair_quotes,
                map(lexicon.tag, pc.utf8_lower(texts).to_pylist()),
                marks_ahead.tolist(),
            )
            weights = np.fromiter(map(grammar.weigh, tag_sequences), float)
            texts = texts.filter(weights > 0)
            row_indices = row_indices[weights > 0]
            weights = weights[weights > 0]
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            clause_structs = pa.StructArray.from_arrays(
                [texts, pa.array(weights)], fields=list(_CLAUSE_TYPE)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_chars": pc.utf8_length(batch["text"]),
                    "evidence": RaggedArray(weights, offsets).sums(),
                    "clauses": pa.ListArray.from_arrays(offsets, clause_structs),
                }
            )

    return map_batches(select_texts(docs), match_batches, _MATCH_SCHEMA)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _extract_features(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    return (
        match_clauses(sample, lexicon)
        .drop("clauses")
        .join(F.broadcast(sample.drop("text")), "doc_id")
    )


def _count_stem_hits(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count occurrences (`hits`) per document and `stem`, excluding words already in the lexicon."""
    docs = sample.repartition(get_shuffle_partitions(sample.sparkSession), "doc_id")
    words = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)).alias(
            "word"
        ),
    )
    unknown_words = words.filter(
        ~F.col("word").isin(" ".join(lexicon.words.values()).split())
    )
    padded_words = unknown_words.filter(F.length("word") >= SHORTEST_STEM).withColumn(
        "word", F.concat("word", F.lit(" "))
    )
    stem_lengths = F.explode(
        F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))
    )
    stem_groups = padded_words.withColumn("size", stem_lengths).groupBy(
        "doc_id", F.left("word", "size").alias("stem")
    )
    return stem_groups.agg(F.count("*").alias("hits"))


def _top_stem_postings(
    postings: DataFrame,
    curve: CalibrationCurve,
    learned_stems: list[str],
    max_candidates: int,
) -> pa.Table:
    """Collect postings for the top `max_candidates` stems by gain, excluding prefixes and extensions of `learned_stems`."""
    evidence = F.col("evidence")
    fixed_cols = (F.col("n_chars"), F.col("toxic"))
    likelihood_ratio = curve.likelihood(
        evidence + F.col("hits"), *fixed_cols
    ) / curve.likelihood(evidence, *fixed_cols)
    gains = postings.groupBy("stem").agg(
        F.round(F.sum(F.log(likelihood_ratio)), 6).alias("gain")
    )
    learned_df = postings.sparkSession.createDataFrame(
        pa.table({"taken": pa.array(learned_stems, pa.string())})
    )
    overlaps = F.startswith("stem", "taken") | F.startswith("taken", "stem")
    candidates = gains.filter(F.col("gain") >= MIN_GAIN).join(
        F.broadcast(learned_df), overlaps, "left_anti"
    )
    top_candidates = candidates.orderBy(F.desc("gain"), "stem").limit(max_candidates)
    return postings.join(F.broadcast(top_candidates), "stem", "left_semi").toArrow()


def _choose_stems(postings: pa.Table, curve: CalibrationCurve) -> list[str]:
    """Greedily select stems by marginal log-likelihood gain until none reaches MIN_GAIN."""
    # Descending order puts a longer stem before its prefixes, so ties resolve to the longer stem.
    stems = sorted(pc.unique(postings["stem"]).to_pylist(), reverse=True)
    stem_indices = pc.index_in(
        postings["stem"], pa.array(stems, pa.string())
    ).to_numpy()
    _, doc_indices = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
    hits, evidence, n_chars, toxic = (
        postings[name].to_numpy() for name in ("hits", "evidence", "n_chars", "toxic")
    )
    selected_stems = []
    is_candidate = np.ones(len(stems), bool)
    while is_candidate.any():
        likelihood_ratios = curve.likelihood(
            evidence + hits, n_chars, toxic
        ) / curve.likelihood(evidence, n_chars, toxic)
        gains = (
            np.bincount(stem_indices, np.log(likelihood_ratios)).round(6) * is_candidate
        )
        best_index = gains.argmax()
        if gains[best_index] < MIN_GAIN:
            break
        selected_stems.append(stems[best_index])
        evidence = (
            evidence
            + np.bincount(doc_indices, hits * (stem_indices == best_index))[doc_indices]
        )
        is_candidate &= [
            not (
                stem.startswith(stems[best_index]) or stems[best_index].startswith(stem)
            )
            for stem in stems
        ]
    return selected_stems


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    sample_size: int = 8000,
    max_candidates: int = 1000,
) -> ToxicityModel:
    """Extend `base_model` with stems learned from at most `sample_size` labelled documents, sampled by hash.

    Each iteration selects from up to `max_candidates` stems. All gains are then recomputed with the selected
    stems in the lexicon, until no stem reaches MIN_GAIN.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels and labels for unknown documents are ignored, and
    conflicting labels resolve to 1. With no labels, the result equals `base_model`.
    """
    sample = _sample_labelled_docs(docs, labels, sample_size)
    hits = materialize(_count_stem_hits(sample, base_model.lexicon))
    learned_stems = []
    while True:
        lexicon = replace(
            base_model.lexicon, stems=(*base_model.lexicon.stems, *learned_stems)
        )
        features = materialize(_extract_features(sample, lexicon))
        postings = _top_stem_postings(
            hits.join(F.broadcast(features), "doc_id"),
            base_model.curve,
            learned_stems,
            max_candidates,
        )
        if not (new_stems := _choose_stems(postings, base_model.curve)):
            break
        learned_stems += new_stems

    table = features.toArrow().sort_by("doc_id")
    return ToxicityModel(
        lexicon,
        base_model.curve.fit(
            *[table[name].to_numpy() for name in ("evidence", "n_chars", "toxic")]
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row independently from its full text, without a shuffle.

    Clauses end at sentence-ending punctuation, semicolons and line breaks. A quotation may span clauses within a line.

    Returns one row per input row, including duplicates and null ids, with `doc_id`, a `score` from 0 to 1, and the
    matched `clauses`, whose weights sum to `evidence`. Null and empty texts get the model's minimum score, like any
    other text without a match. Empty input produces an empty result.
    """
    score = model.curve.score(F.col("evidence"), F.col("n_chars"))
    return match_clauses(docs, model.lexicon).select(
        "doc_id", score.alias("score"), "evidence", "clauses"
    )
