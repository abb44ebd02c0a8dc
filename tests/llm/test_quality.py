import math
import random

import numpy as np
import pyarrow as pa
import pytest

from stakewatch.llm import quality, queries
from stakewatch.llm.heuristics import GOOD, JUNK, TextProfiler
from stakewatch.sources.tables import read_table
from tests.llm.texts import documents, prose, words


def junk(rng, kind):
    """Generate low-quality text of the given kind: all caps (0), symbols (1), keyword list (2) or repetition (3)."""
    sampled_words = words(rng, rng.randint(40, 200))
    return [
        " ".join(f"{word.upper()}!!" for word in sampled_words),
        " ".join(word + rng.choice("#$%") * 3 for word in sampled_words),
        " | ".join(word for word in sampled_words if len(word) > 3),
        " ".join(word for word in sampled_words[:6] for _ in range(25)),
    ][kind]


def test_em_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(12)
    accuracies = np.array([0.98, 0.95, 0.9, 0.8, 0.6])
    is_junk = rng.random(50_000) < 0.25
    junk_votes = is_junk[:, None] == (rng.random((50_000, 5)) < accuracies)
    patterns = np.where(junk_votes, JUNK, GOOD) @ 3 ** np.arange(5)
    model = quality.LabelModel.fit(*np.unique(patterns, return_counts=True), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert np.mean((model.chance_of_good(patterns) < 0.5) == is_junk) > 0.97


def test_em_matches_per_document_reference():
    rng, prior = random.Random(16), 5
    docs = [
        [rng.choices(range(3), weights)[0] for _ in range(3)]
        for weights in [(8, 1, 1)] * 45 + [(1, 1, 5)] * 15
    ]
    prior_vote_probs = vote_probs = [[quality._ON_GOOD] * 3, [quality._ON_JUNK] * 3]
    class_probs = [0.8, 0.2]

    def compute_posterior(doc):
        joint = [
            class_probs[c]
            * math.prod(vote_probs[c][voter][vote] for voter, vote in enumerate(doc))
            for c in (0, 1)
        ]
        return [prob / sum(joint) for prob in joint]

    for _ in range(100):
        vote_counts = prior * np.array(prior_vote_probs)
        class_counts = [prior * 0.8, prior * 0.2]
        for doc in docs:
            for c, prob in enumerate(compute_posterior(doc)):
                class_counts[c] += prob
                for voter, vote in enumerate(doc):
                    vote_counts[c, voter, vote] += prob
        vote_probs, class_probs = [
            [row / sum(row) for row in per_class] for per_class in vote_counts
        ], [count / sum(class_counts) for count in class_counts]

    patterns = np.array(docs) @ [1, 3, 9]
    unique_patterns, counts = np.unique(patterns, return_counts=True)
    model, _ = quality.LabelModel._maximise(
        np.array(prior_vote_probs),
        quality.LabelModel._cast(unique_patterns, 3),
        counts,
        prior,
    )
    assert model.votes == pytest.approx(np.array(vote_probs))
    assert model.chance_of_good(patterns) == pytest.approx(
        [compute_posterior(doc)[0] for doc in docs]
    )


def test_scores_match_dot_product_with_training_features(spark):
    rng = random.Random(17)
    diverse_text = " ".join(
        word + "".join(rng.choices("#$%&*+=<>", k=3)) for word in words(rng, 3_000)
    )
    texts = [
        diverse_text,
        prose(rng, 200),
        "one",
        *(junk(rng, kind) for kind in range(4)),
    ]
    model = quality.QualityModel(
        TextProfiler(),
        None,
        np.random.default_rng(0).normal(size=TextProfiler().buckets),
    )
    examples = [
        quality._build_examples(TextProfiler(), pa.array([text]))[0].as_py()
        for text in texts
    ]
    assert len(examples[0]["buckets"]) > 3_000
    logits = [
        sum(
            model.weights[b] * value
            for b, value in zip(example["buckets"], example["values"])
        )
        for example in examples
    ]
    scores = [
        row.score
        for row in sorted(
            quality.score_quality(documents(spark, texts, 1), model).collect()
        )
    ]
    assert scores == pytest.approx([1 / (1 + math.exp(-logit)) for logit in logits])


def test_learns_all_kinds_of_low_quality_text_without_labels(spark):
    rng = random.Random(13)

    def make_corpus(size):
        return [
            (
                junk(rng, doc_id // 5 % 4)
                if doc_id % 5 == 0
                else prose(rng, rng.randint(3, 300))
            )
            for doc_id in range(size)
        ]

    model = quality.train_quality_model(
        documents(spark, make_corpus(800)), max_examples=500
    )
    filtered_df = quality.drop_low_quality(documents(spark, make_corpus(200)), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(200) if doc_id % 5
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(14)
    docs = documents(
        spark,
        [prose(rng, rng.randint(1, 200)) for _ in range(200)]
        + ["今日は晴れです。散歩に行きます。" * 20],
    )
    assert (
        quality.drop_low_quality(docs, quality.train_quality_model(docs)).count() == 201
    )


def test_edge_cases(spark):
    rng = random.Random(15)
    clean_text = prose(rng, 80)
    texts = [
        None,
        "",
        " \n ",
        clean_text,
        clean_text,
        prose(rng, 70_000),
        clean_text + (" " + junk(rng, 1)) * 50,
    ]
    docs = documents(spark, texts).selectExpr("*", "'x' AS score", "1 AS pattern")
    scores = [
        row.score
        for row in sorted(
            quality.score_quality(docs, quality.train_quality_model(docs)).collect()
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] == scores[4] and min(scores[3:6]) > 0.5 > scores[6]
    untrained_model = quality.train_quality_model(docs.limit(0))
    assert (
        quality.score_quality(docs.filter("doc_id = 3"), untrained_model).first().score
        == 0.5
    )
    assert (
        quality.drop_low_quality(
            docs.filter("doc_id = 3"), untrained_model, threshold=0.5
        ).count()
        == 1
    )
    assert quality.drop_low_quality(docs.limit(0), untrained_model).isEmpty()


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    rows = (
        queries.quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05
