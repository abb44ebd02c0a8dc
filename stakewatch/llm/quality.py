"""A text quality classifier trained with weak supervision instead of labelled data.

Overlapping heuristics act as labelling functions and vote on every document. Expectation-maximisation
(EM) over the corpus-wide vote pattern counts estimates how each behaves on good text and on junk (Dawid
and Skene, 1979). The resulting soft labels train a linear classifier on hashed features, which also
covers documents on which the heuristics abstain or disagree. Text is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.heuristics import GOOD, JUNK, TextProfiler, Words
from stakewatch.llm.ragged import Ragged
from stakewatch.llm.runtime import column, model_udf, sample_predicate, with_fields

# Prior vote probabilities (good, abstain, junk) of a labelling function on good text, on generic junk, and on
# the junk type it targets. The prior is weighted as a small fraction of the corpus and prevents label switching.
_ON_GOOD = (0.9, 0.09, 0.01)
_ON_JUNK = (0.6, 0.15, 0.25)
_ON_OWN_JUNK = (0.01, 0.04, 0.95)
_PRIOR_SHARE = 0.002
_PRIOR_DOCUMENTS = 5
_EXPECTED_GOOD = 0.8
# n labelling functions produce up to 3^n vote patterns, whose counts are collected to the driver.
_MAX_LABELLING_FUNCTIONS = 12
_EM_STEPS = 100
_DESCENT_STEPS = 150
_LEARNING_RATE = 0.1
_SHRINKAGE = 1e-5
_EXAMPLE_SCHEMA = "struct<pattern: long, buckets: array<int>, values: array<float>>"


@dataclass(frozen=True)
class LabelModel:
    """A mixture model of good text (class 0) and one or more junk classes, with mixture weights ``shares``.

    ``votes[c, l, v]`` is the probability that labelling function ``l`` votes ``v`` in class ``c``. Overlapping
    functions fire together on some types of junk but not on others, which a single junk class cannot model.
    """

    votes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, num_labellers: int
    ) -> "LabelModel":
        """Estimate each labelling function's vote probabilities from the vote pattern counts.

        A function gets a dedicated junk class only if that clearly improves the log-likelihood.
        """
        one_hot = cls._cast(patterns, num_labellers)
        prior_weight = _PRIOR_SHARE * counts.sum() + _PRIOR_DOCUMENTS
        priors = [
            np.tile(_ON_GOOD, (num_labellers, 1)),
            np.tile(_ON_JUNK, (num_labellers, 1)),
        ]
        best_model, best_loglik = cls._maximise(
            np.array(priors), one_hot, counts, prior_weight
        )
        for labeller_mask in np.eye(num_labellers, dtype=bool):
            junk_prior = np.where(labeller_mask[:, None], _ON_OWN_JUNK, _ON_JUNK)
            model, loglik = cls._maximise(
                np.array([*priors, junk_prior]), one_hot, counts, prior_weight
            )
            if loglik > best_loglik + prior_weight:
                best_model = model
                best_loglik = loglik
                priors = [*priors, junk_prior]
        return best_model

    @classmethod
    def _maximise(
        cls,
        priors: np.ndarray,
        one_hot: np.ndarray,
        counts: np.ndarray,
        prior_weight: float,
    ) -> tuple["LabelModel", float]:
        """Run EM starting from the vote ``priors`` and return the fitted model and its log-likelihood."""
        num_junk = len(priors) - 1
        model = initial = cls(
            priors,
            np.append(
                _EXPECTED_GOOD, np.full(num_junk, (1 - _EXPECTED_GOOD) / num_junk)
            ),
        )
        for _ in range(_EM_STEPS):
            joint = model._joint(one_hot)
            expected_counts = joint * (counts / joint.sum(axis=1))[:, None]
            votes = (expected_counts.T @ one_hot).reshape(
                priors.shape
            ) + prior_weight * priors
            class_counts = expected_counts.sum(axis=0) + prior_weight * initial.shares
            model = cls(
                votes / votes.sum(axis=2, keepdims=True),
                class_counts / class_counts.sum(),
            )
        return model, float(counts @ np.log(model._joint(one_hot).sum(axis=1)))

    @staticmethod
    def _cast(patterns: np.ndarray, num_labellers: int) -> np.ndarray:
        """One-hot encode the votes in each pattern."""
        return np.eye(3)[
            patterns[:, None] // 3 ** np.arange(num_labellers) % 3
        ].reshape(len(patterns), 3 * num_labellers)

    def _joint(self, one_hot: np.ndarray) -> np.ndarray:
        return (
            np.exp(one_hot @ np.log(self.votes).reshape(len(self.votes), -1).T)
            * self.shares
        )

    def chance_of_good(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        joint = self._joint(self._cast(patterns, self.votes.shape[1]))
        return joint[:, 0] / joint.sum(axis=1)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.votes * self.shares[:, None, None]
        return (joint[0, :, GOOD] + joint[1:, :, JUNK].sum(axis=0)) / joint[
            :, :, [GOOD, JUNK]
        ].sum(axis=(0, 2))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier and the label model that produced its training labels."""

    profiler: TextProfiler
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        word_features, text_features = self.profiler.features(
            words, self.profiler.signals(words)
        )
        mean_weight = words.places.sums(self.weights.take(word_features)).sum(
            axis=0
        ) / np.maximum(words.counts, 1)
        return pa.array(
            _sigmoid(mean_weight + self.weights[text_features].sum(axis=0))
            * (words.counts > 0)
        )


def _compute_vote_patterns(profiler: TextProfiler, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    return pa.array(
        profiler.patterns(profiler.signals(words)), pa.int64(), mask=words.counts == 0
    )


def _build_examples(profiler: TextProfiler, texts: pa.Array) -> pa.Array:
    """Return each text's vote pattern and a sparse vector of all the features used for scoring."""
    words = Words.of(texts)
    signals = profiler.signals(words)
    word_features, text_features = profiler.features(words, signals)
    keys, counts = np.unique(
        words.places.owners * profiler.buckets + word_features, return_counts=True
    )
    row_indices, buckets = np.divmod(keys, profiler.buckets)
    values = np.concatenate(
        [counts / words.counts[row_indices], np.ones(text_features.size)]
    )
    row_indices = np.concatenate(
        [row_indices, np.tile(np.arange(len(texts)), len(text_features))]
    )
    order = np.argsort(row_indices, kind="stable")
    lengths = np.bincount(row_indices, minlength=len(texts))
    fields = [
        pa.array(profiler.patterns(signals), pa.int64(), mask=words.counts == 0),
        Ragged.of_lengths(
            np.append(buckets, text_features)[order].astype(np.int32), lengths
        ).to_lists(),
        Ragged.of_lengths(values[order].astype(np.float32), lengths).to_lists(),
    ]
    return pa.StructArray.from_arrays(fields, ["pattern", "buckets", "values"])


def _fit_logistic_regression(
    examples: pa.Table, targets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Fit logistic regression to soft labels with full-batch Adam and return the weights."""
    weights = np.zeros(num_buckets)
    if not examples.num_rows:
        return weights
    active_buckets, indices = np.unique(
        pc.list_flatten(examples["buckets"]).to_numpy(), return_inverse=True
    )
    values = pc.list_flatten(examples["values"]).to_numpy().astype(np.float64)
    rows = Ragged.of_lengths(
        values, pc.list_value_length(examples["buckets"]).to_numpy()
    )
    coefs, moment1, moment2 = np.zeros((3, len(active_buckets)))
    for step in range(1, _DESCENT_STEPS + 1):
        errors = _sigmoid(rows.sums(coefs.take(indices) * values)) - targets
        gradient = (
            np.bincount(indices, np.repeat(errors, rows.lengths) * values)
            / len(targets)
            + _SHRINKAGE * coefs
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        coefs -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-5)
        )
    weights[active_buckets] = coefs
    return weights


def train_quality_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    profiler: TextProfiler = TextProfiler(),
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit the label model on all ``docs`` and the classifier on a sample of at most ``max_examples``.

    The id is used only for sampling, and texts are not truncated. Texts without words are ignored, and rows
    are not deduplicated. If no usable text remains, the model scores every non-blank text 0.5.
    """
    if not 0 < len(profiler.labellers) <= _MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {_MAX_LABELLING_FUNCTIONS} labellers")
    spark = docs.sparkSession
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    pattern_udf = model_udf(spark, profiler, _compute_vote_patterns, "long")
    count_rows = texts.groupBy(pattern_udf("text").alias("pattern")).count().collect()
    pattern_counts = sorted(tuple(row) for row in count_rows if row.pattern is not None)
    patterns, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
    label_model = LabelModel.fit(patterns, counts, len(profiler.labellers))

    example_udf = model_udf(spark, profiler, _build_examples, _EXAMPLE_SCHEMA)
    sampled = texts.filter(
        sample_predicate(F.col("id"), int(counts.sum()), max_examples)
    )
    featurized = with_fields(
        sampled, example_udf("text"), "pattern", "buckets", "values"
    ).drop("text")
    examples = featurized.limit(max_examples).toArrow()
    examples = examples.filter(pc.is_valid(examples["pattern"]))
    targets = label_model.chance_of_good(examples["pattern"].to_numpy())
    return QualityModel(
        profiler,
        label_model,
        _fit_logistic_regression(examples, targets, profiler.buckets),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column: the probability that the text is prose rather than junk.

    The score depends only on the full text, so identical texts get identical scores. Length is not penalised,
    but null or blank text scores 0. Other columns are preserved, and empty input gives empty output.
    """
    score_udf = model_udf(docs.sparkSession, model, QualityModel.scores, "double")
    return docs.withColumn("score", score_udf(column(text_column)))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Null and blank texts score 0 and are dropped."""
    score_udf = model_udf(docs.sparkSession, model, QualityModel.scores, "double")
    return docs.filter(score_udf(column(text_column)) >= threshold)
