"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit of the code has a logistic classifier over hashed byte n-grams of words.
A text is assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva,
2008): each bit contributes its classifier's loss, weighted by that classifier's reliability for the language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import select_texts
from hourloom.llm.tasks import Batches, RaggedArray, map_batches, split_words
from hourloom.llm.text import sanitize_text
from hourloom.operators.joins import top_per_key
from hourloom.scratch import materialize

UNDETERMINED = "und"

# Train on passages of these lengths from each sampled document, so that short texts are also classified well.
PASSAGE_CHARS = (24, 96, 256)
# Confidence grows with the square root of the word count up to this cap, so long mixed-language texts stay uncertain.
CONFIDENT_WORDS = 64

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 4
# ASCII digits and punctuation carry no language signal, so map them to spaces.
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_OVERSAMPLING = 4
_EPOCHS = 2
_STEP_PASSAGES = 256
_LEARNING_RATE = 0.1
_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, runner_up string, ambiguous boolean"
)


def build_codebook(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language.

    Uses an exhaustive code (every binary split) for up to six languages, otherwise the best of many random codes.
    """
    if n_languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n_languages - 1)]
        return np.array(splits[1:] or splits, np.float32).T
    shape = (200, n_languages, math.ceil(10 * math.log2(n_languages)))
    codes = np.random.default_rng(0).choice(np.array([1, -1], np.float32), shape)
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


class _NgramMatrix:
    """Sparse n-gram feature matrix, factored into two mappings: texts to words, and distinct words to n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        vocabulary, self._words = split_words(texts)
        self._has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
        self.n_words = RaggedArray(
            self._has_letter[self._words.values].astype(np.int32), self._words.offsets
        ).sums()
        self._scale = np.sqrt(np.minimum(self.n_words, CONFIDENT_WORDS)) / np.maximum(
            self.n_words, 1
        )

        self._spelt = RaggedArray.of_bytes(
            pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
        )
        size = len(self._spelt.values)
        data = np.pad(_LETTER_OR_SPACE[self._spelt.values], (0, _MAX_NGRAM_LENGTH))
        word_idx = np.pad(
            self._spelt.owners(), (0, _MAX_NGRAM_LENGTH), constant_values=-1
        )
        self._slots, ngram = [], np.zeros(size, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram = (ngram << 8) | data[offset : offset + size]
            slots = (ngram * np.uint32(2654435761)) >> (32 - _HASH_BITS)
            # N-grams that are all spaces or cross a word boundary map to slot 0, whose weight is always zero.
            is_valid = (ngram != int.from_bytes(b" " * (offset + 1))) & (
                word_idx[offset : offset + size] == word_idx[:size]
            )
            self._slots.append((slots * is_valid).view(np.int32))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's margin for each text, with shape (n_texts, n_bits)."""
        columns = []
        for bit_weights in weights:
            per_byte = sum(bit_weights.take(slots) for slots in self._slots)
            per_word = (
                RaggedArray(per_byte, self._spelt.offsets).sums().astype(np.float64)
                * self._has_letter
            )
            columns.append(
                RaggedArray(per_word[self._words.values], self._words.offsets).sums()
                * self._scale
            )
        return np.stack(columns, axis=1)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute one classifier's gradient from its error on each text."""
        per_occurrence = np.repeat(errors * self._scale, self._words.lengths)
        per_word = (
            np.bincount(self._words.values, per_occurrence, len(self._has_letter))
            * self._has_letter
        )
        per_ngram = np.tile(np.repeat(per_word, self._spelt.lengths), _MAX_NGRAM_LENGTH)
        gradient = np.bincount(np.concatenate(self._slots), per_ngram, 2**_HASH_BITS)
        gradient[0] = 0
        return gradient


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: `languages`, their `code`, per-bit `weights`, and each bit's `reliability` per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, passages: pa.Array, labels: list[str]) -> LanguageModel:
        """Train with Adagrad. Reliability is measured on each minibatch before the weights are updated with it."""
        languages = sorted(set(labels)) or [UNDETERMINED]
        code = build_codebook(len(languages))
        classes = np.array([languages.index(label) for label in labels], int)
        weights = np.zeros((code.shape[1], 2**_HASH_BITS), np.float32)
        grad_sq_sum = np.ones_like(weights)
        n_correct = np.ones_like(code)
        rng = np.random.default_rng(0)
        n_steps = min(len(labels), max(16, len(labels) // _STEP_PASSAGES))
        for _ in range(_EPOCHS if labels else 0):
            for batch_idx in np.array_split(rng.permutation(len(labels)), n_steps):
                ngrams = _NgramMatrix(passages.take(batch_idx))
                targets = code[classes[batch_idx]]
                margins = ngrams.margins(weights)
                np.add.at(n_correct, classes[batch_idx], margins * targets > 0)
                for bit, errors in enumerate((np.tanh(margins / 2) - targets).T / 2):
                    gradient = ngrams.gradient(errors)
                    nonzero = np.flatnonzero(gradient != 0)
                    grad_sq_sum[bit, nonzero] += gradient[nonzero] ** 2
                    weights[bit, nonzero] -= (
                        _LEARNING_RATE
                        * gradient[nonzero]
                        / np.sqrt(grad_sq_sum[bit, nonzero])
                    )
        return cls(
            languages, code, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return (n_texts, n_languages) probabilities: a softmax over negated loss-weighted codeword distances."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        distances = (
            pos_loss @ (self.reliability * (self.code > 0)).T
            + neg_loss @ (self.reliability * (self.code < 0)).T
        )
        # Two codewords differ in about half their bits, so doubling the difference puts it on the scale of one margin.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_lead: float) -> dict[str, pa.Array]:
        """Return the prediction columns described in `identify_languages`."""
        ngrams = _NgramMatrix(texts)
        probs = np.pad(self.decode(ngrams.margins(self.weights)), ((0, 0), (0, 1)))
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best, second = np.take_along_axis(probs, top_two, axis=1).T
        names = np.array([*self.languages, None], object)
        has_letter = ngrams.n_words > 0
        return {
            "lang_pred": pa.array(
                np.where(has_letter, names[top_two[:, 0]], UNDETERMINED), pa.string()
            ),
            "score": pa.array(
                best * (has_letter & (names[top_two[:, 0]] != UNDETERMINED))
            ),
            "runner_up": pa.array(
                np.where(has_letter, names[top_two[:, 1]], None), pa.string()
            ),
            "ambiguous": pa.array(~has_letter | (best - second < min_lead)),
        }


def _sample_passages(text: Column, text_hash: Column) -> Column:
    starts = [
        1 + F.pmod(text_hash, F.greatest(F.length(text) - length, F.lit(1)))
        for length in PASSAGE_CHARS
    ]
    return F.array(
        *[
            F.substring(text, start, F.lit(length))
            for start, length in zip(starts, PASSAGE_CHARS)
        ]
    )


def train_language_model(docs: DataFrame, sample_docs: int = 4000) -> LanguageModel:
    """Train on a sample of the documents that have a non-null `lang` and at least one letter in `text`.

    Sampling is hash-based and stratified by language: at most `sample_docs` distinct texts, with an equal quota
    per language. Each text contributes one passage per length in PASSAGE_CHARS, taken from a pseudo-random offset.
    Duplicate texts count once.
    """
    labelled = docs.select("lang", sanitize_text().alias("text")).dropna(
        subset=["lang"]
    )
    labelled = labelled.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    lang_counts = materialize(
        labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n_texts"))
    )
    docs_per_lang = sample_docs // max(lang_counts.count(), 1)
    if not docs_per_lang:
        raise ValueError(
            f"there are more languages than the {sample_docs} documents to sample"
        )
    # Downsample first so that each language only sorts a few times its quota, however large it is.
    with_counts = labelled.join(F.broadcast(lang_counts), "lang")
    downsampled = with_counts.filter(
        F.col("draw") / 2.0**63 * F.col("n_texts") < _OVERSAMPLING * docs_per_lang
    )
    passages = _sample_passages(F.col("text"), F.col("draw")).alias("passages")
    candidates = (
        downsampled.filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", "draw", passages)
        .distinct()
    )
    selected = top_per_key(candidates, ["lang"], ["draw"], docs_per_lang, "rank")
    sample = selected.select("lang", F.explode("passages").alias("passage")).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("passage", "ascending")])
    return LanguageModel.fit(
        sample["passage"].combine_chunks(), sample["lang"].to_pylist()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Predict each row's language using only its full text, without a shuffle.

    Returns one row per input row, including duplicates and null ids, with `doc_id`, `lang_pred`, its `score` from
    0 to 1, the `runner_up`, and `ambiguous`, which is true if the score exceeds the runner-up's by less than
    `min_lead`. Ties are broken by language name. A null text, or one with no letters, is `und` with score 0 and is
    ambiguous. A model trained without labels predicts `und` for all other texts too, but does not mark them
    ambiguous. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **broadcast_model.value.predict(batch["text"], min_lead),
                }
            )

    return map_batches(select_texts(docs), predict_batches, _PREDICTION_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_lead: float = 0.1,
) -> DataFrame:
    """Return the unmodified rows whose predicted language is unambiguous and, if given, in `languages`."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    allowed = pa.array(model.languages if languages is None else languages, pa.string())

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            preds = broadcast_model.value.predict(batch["text"], min_lead)
            yield batch.select(["row"]).filter(
                pc.and_not(pc.is_in(preds["lang_pred"], allowed), preds["ambiguous"])
            )

    rows = docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    return map_batches(rows, filter_batches, rows.select("row").schema).select("row.*")
