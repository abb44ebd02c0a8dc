"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Spark draws a bounded sample of labelled documents, stratified evenly by language. The model is trained on
their full texts with stochastic gradient descent, calibrated on held-out documents, and broadcast.
Prediction uses the full text and requires no shuffle.
"""

import math
import re
import unicodedata
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.llm.ragged import MemoCache, Ragged, split_clauses
from stakewatch.llm.runtime import (
    column,
    cuts,
    model_udf,
    sample_predicate,
    with_fields,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (2, 3, 4, 5)
_MAX_LANGUAGES = 2_000
_MIN_DOCUMENTS_TO_SPARE = 20
# Maximum words per passage. In text without spaces, every 32 characters count as one word.
_PASSAGE_WORDS = 24
_WORD = re.compile(r"\S{1,32}\s*")
_BATCH, _LEARNING_RATE = 32, 0.3
_CHARS_PER_BATCH = 1 << 15
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


def _normalize_text(text: str) -> str:
    """Extract the runs of letters in ``text``, lowercased and each padded with a space on both sides."""
    text = unicodedata.normalize("NFC", text).lower()
    if text.isalpha():
        return f" {text} "
    text = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text
    )
    return "".join(f" {word} " for word in text.split() if any(map(str.isalpha, word)))


def hash_char_ngrams(texts: list[str], buckets: int) -> Ragged:
    """Return the hashed character n-grams of each text's words, counting word boundaries as characters."""
    normalized = [_normalize_text(text) for text in texts]
    codepoints = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    max_size = max(_NGRAM_SIZES)
    padded = np.append(codepoints, np.full(max_size, ord(" "), np.uint64))
    hashes = np.zeros((len(codepoints), max_size), np.uint64)
    in_word = np.ones((len(codepoints), max_size), bool)
    rolling_hash = codepoints.copy()
    can_extend = (codepoints != ord(" ")) | (
        padded[1 : len(codepoints) + 1] != ord(" ")
    )
    for offset in range(1, max_size):
        next_chars = padded[offset : len(codepoints) + offset]
        rolling_hash = (
            rolling_hash * np.uint64(0x9E3779B97F4A7C15) + next_chars
        ) * np.uint64(0xBF58476D1CE4E5B9)
        hashes[:, offset], in_word[:, offset] = (
            rolling_hash >> np.uint64(32),
            can_extend,
        )
        can_extend = can_extend & (next_chars != ord(" "))
    size_indices = [size - 1 for size in _NGRAM_SIZES]
    hashes = hashes[:, size_indices]
    in_word = in_word[:, size_indices]
    counts = Ragged.of_lengths(
        codepoints, np.array([len(text) for text in normalized], np.int64)
    ).sums(in_word.sum(axis=1))
    return Ragged.of_lengths(
        (hashes[in_word] % np.uint64(buckets)).astype(np.int32), counts.astype(np.int64)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with one ``embeddings`` column per hash bucket and one ``weights`` column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def totals(self, texts: list[str]) -> np.ndarray:
        """Return one column per text: the sum of its subword embeddings, with the subword count in the last row."""
        columns = [np.empty((len(self.embeddings) + 1, 0))]
        for span in cuts(
            np.array([len(text) + 1 for text in texts], np.int64), _CHARS_PER_BATCH
        ):
            ngrams = hash_char_ngrams(texts[span], self.embeddings.shape[1])
            columns.append(
                np.vstack(
                    [
                        [
                            ngrams.sums(row.take(ngrams.values))
                            for row in self.embeddings
                        ],
                        ngrams.lengths,
                    ]
                )
            )
        return np.hstack(columns)

    def logits(self, totals: np.ndarray) -> np.ndarray:
        return (totals[:-1] / np.maximum(totals[-1], 1)).T @ self.weights

    @cached_property
    def _memo(self) -> MemoCache:
        def compute_word_totals(words: list[bytes]) -> list[bytes]:
            columns = self.totals([word.decode(errors="replace") for word in words])
            return [
                row.tobytes() for row in np.ascontiguousarray(columns.T, np.float32)
            ]

        return MemoCache(compute_word_totals)

    def _text_totals(self, texts: pa.Array) -> np.ndarray:
        words, starts = split_clauses(texts)
        encoded = words.dictionary_encode()
        word_totals = Ragged.of_bytes(self._memo(encoded.dictionary), np.float32).values
        word_indices = Ragged(encoded.indices.to_numpy().astype(np.intp), starts)
        rows = np.ascontiguousarray(word_totals.reshape(-1, len(self.embeddings) + 1).T)
        return np.array(
            [word_indices.sums(row.take(word_indices.values)) for row in rows]
        )

    def text_logits(self, texts: pa.Array) -> pa.Array:
        logits = self.logits(self._text_totals(texts))
        return Ragged(
            logits.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        ).to_lists()

    def predict(self, texts: pa.Array) -> pa.Array:
        totals = self._text_totals(texts)
        is_scorable = (totals[-1] > 0) & bool(self.languages)
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if is_scorable.any():
            probabilities = _softmax(
                self.logits(totals[:, is_scorable]) / self.temperature
            )
            best_index[is_scorable], score[is_scorable] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        fields = [labels, score, ~is_scorable | (score < self.reject_below)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])


def split_passages(text: str, rng: np.random.Generator) -> list[str]:
    """Split all of ``text`` into passages of random length, so that the model also learns short texts."""
    words = _WORD.findall(text)
    start = 0
    passages = []
    while start < len(words):
        end = start + int(rng.integers(1, _PASSAGE_WORDS + 1))
        passages.append("".join(words[start:end]))
        start = end
    return passages


def compute_gradients(
    embeddings: np.ndarray, weights: np.ndarray, ngrams: Ragged, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets used, their embedding gradients and the weight gradients for a batch's summed cross-entropy."""
    buckets, inverse = np.unique(ngrams.values, return_inverse=True)
    counts = np.bincount(
        ngrams.owners * len(buckets) + inverse, minlength=len(targets) * len(buckets)
    ).reshape(len(targets), -1)
    frequencies = (counts / np.maximum(ngrams.lengths, 1)[:, None]).astype(
        embeddings.dtype
    )
    hidden = frequencies @ embeddings[buckets]
    error = _softmax(hidden @ weights)
    error[np.arange(len(targets)), targets] -= 1
    return buckets, frequencies.T @ (error @ weights.T), hidden.T @ error


def _fit_sgd(
    model: LanguageModel, examples: list[str], targets: np.ndarray, steps: int, rng
) -> LanguageModel:
    """Train with mini-batch gradient descent and a learning rate that decays linearly to zero.

    Every example is used at least once, and each language is oversampled until it fills its share of ``steps``.
    """
    min_examples = math.ceil(steps * _BATCH / len(model.languages))
    indices_by_language = (
        rng.permutation(np.flatnonzero(targets == target))
        for target in range(len(model.languages))
    )
    order = rng.permutation(
        np.concatenate(
            [
                np.resize(indices, max(len(indices), min_examples))
                for indices in indices_by_language
            ]
        )
    )
    embeddings = np.ascontiguousarray(model.embeddings.T)
    weights = model.weights.copy()
    for start in range(0, len(order), _BATCH):
        batch, learning_rate = order[start : start + _BATCH], _LEARNING_RATE * (
            1 - start / len(order)
        )
        ngrams = hash_char_ngrams([examples[i] for i in batch], len(embeddings))
        buckets, embedding_grads, weight_grads = compute_gradients(
            embeddings, weights, ngrams, targets[batch]
        )
        embeddings[buckets] -= learning_rate * embedding_grads
        weights -= learning_rate * weight_grads
    return replace(
        model, embeddings=np.ascontiguousarray(embeddings.T), weights=weights
    )


def _calibrate(
    model: LanguageModel, holdout: DataFrame, max_texts: int, precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then pick the lowest score threshold that achieves ``precision``."""
    logits_udf = model_udf(
        holdout.sparkSession, replace(model), LanguageModel.text_logits, "array<double>"
    )
    eligible = holdout.filter(
        F.col("label").isin(*model.languages) & F.col("text").rlike(r"\p{L}")
    )
    samples = sorted(
        eligible.select("label", logits_udf("text")).limit(max_texts).collect()
    )
    if not samples:
        return model
    logits = np.array([row[1] for row in samples])
    targets = np.searchsorted(model.languages, [row[0] for row in samples])
    # Smooth the labels, as in Platt scaling, so that a few correct predictions do not cause overconfidence.
    soft_labels = (
        np.eye(len(model.languages))[targets] * len(samples) + 1 / len(model.languages)
    ) / (len(samples) + 1)
    temperatures = np.geomspace(1 / 8, 8, 49)
    temperature = float(
        min(
            temperatures,
            key=lambda t: -(soft_labels * np.log(_softmax(logits / t) + 1e-300)).sum(),
        )
    )
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(
        logits.argmax(axis=1)[order] == targets[order]
    ) >= precision * np.arange(1, len(order) + 1)
    reject_below = float(scores[order][meets_precision].min(initial=1.0))
    return replace(
        model, temperature=temperature, reject_below=min(reject_below, precision)
    )


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    id_column: str = "doc_id",
    max_documents: int = 2_000,
    max_texts: int = 2_000,
    buckets: int = 1 << 16,
    dimensions: int = 16,
    steps: int = 2_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the full texts of at most ``max_documents`` labelled ``docs``, for at least ``steps`` steps.

    Each language gets an equal share of both budgets, and at least one document, so rare languages are learned too.
    The id is used only for sampling. A tenth of the documents of each common language is held out; at most
    ``max_texts`` of those are used to calibrate the scores and pick the score threshold that achieves ``precision``.
    Duplicate rows are not removed. Rows with no label or no letters are ignored; if no rows remain, as with empty
    input, the returned model has no languages.
    """
    text = F.make_valid_utf8(column(text_column))
    label = column(label_column).cast("string")
    labelled = docs.select(
        column(id_column).alias("id"), text.alias("text"), label.alias("label")
    ).dropna(subset="label")
    label_counts = dict(
        labelled.groupBy("label").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > _MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {_MAX_LANGUAGES} languages")
    empty_model = LanguageModel(
        (),
        np.zeros((dimensions, buckets), np.float32),
        np.zeros((dimensions, 0), np.float32),
    )
    if not label_counts:
        return empty_model

    quota = max(1, max_documents // len(label_counts))
    label_count = F.create_map(
        *(F.lit(value) for pair in label_counts.items() for value in pair)
    )[F.col("label")]
    is_holdout = (label_count >= _MIN_DOCUMENTS_TO_SPARE) & (
        F.pmod(F.hash("id"), F.lit(10)) == 0
    )
    candidates = labelled.filter(
        ~is_holdout
        & sample_predicate(F.col("id"), label_count, 2 * quota + 20)
        & F.col("text").rlike(r"\p{L}")
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("id", "text"))
    )
    train_rows = sorted(
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= quota)
        .select("label", "text")
        .collect()
    )
    if not train_rows:
        return empty_model

    rng = np.random.default_rng(seed)
    labels, examples = zip(
        *(
            (row.label, passage)
            for row in train_rows
            for passage in split_passages(row.text, rng)
        )
    )
    languages, targets = np.unique(labels, return_inverse=True)
    weights = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    model = replace(empty_model, languages=tuple(languages.tolist()), weights=weights)
    model = _fit_sgd(model, list(examples), targets, steps, rng)
    holdout = labelled.filter(
        is_holdout
        & sample_predicate(F.col("id"), sum(label_counts.values()), 10 * max_texts)
    )
    return _calibrate(model, holdout, max_texts, precision)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag.

    A prediction is rejected if its score is too low for the precision that the model was calibrated to.
    It depends only on the row's full text, and ties go to the first language alphabetically. Null texts,
    texts with no letters, and all texts when the model has no languages are labelled ``und``, scored 0
    and rejected. Duplicate rows get the same prediction, and empty input returns no rows. Existing columns
    are preserved, except that the three output columns overwrite any with the same name.
    """
    predict_udf = model_udf(
        docs.sparkSession, model, LanguageModel.predict, _PREDICTION_SCHEMA
    )
    return with_fields(
        docs, predict_udf(column(text_column)), "lang_pred", "score", "rejected"
    )
