import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stakewatch.llm import queries, queries_sql, ranking
from stakewatch.llm.fptree import DocumentTree, TopKResults, QueryBatch
from stakewatch.llm.ragged import Ragged
from tests.builders import settings
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import prose


def tokenize(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(docs, query_rows, k=10, k1=8, b=90):
    docs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    hits = []
    for query_id, text in query_rows:
        query_terms, scores = set(tokenize(text)), []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // total_terms
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in query_terms
                if t in tf
            )
            scores.append((-sum(term_scores), doc_id))
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:k], 1)
            if neg_score
        ]
    return sorted(hits)


def search(spark, docs, query_rows, *args, **options):
    conflicting_cols = ["*", "1 AS id", "2 AS score", "3 AS terms", "4 AS `a.b`"]
    docs = (
        spark.createDataFrame(docs, "doc_id long, text string")
        .selectExpr(*conflicting_cols)
        .repartition(2)
    )
    query_rows = spark.createDataFrame(
        query_rows, "query_id long, text string"
    ).selectExpr(*conflicting_cols)
    return sorted(
        map(tuple, ranking.rank_documents(docs, query_rows, *args, **options).collect())
    )


def make_ragged(rows):
    return Ragged.of_lengths(np.concatenate(rows), list(map(len, rows)))


def test_tree_shares_prefixes_and_internal_nodes_store_subtree_bounds():
    paths = make_ragged([[0, 1, 2], [3], [0, 1, 3], [0], [0, 1, 2]])
    counts = np.array([1, 1, 1, 9, 2, 300, 1, 5, 1, 1, 4])
    tree = DocumentTree.of(
        np.array([50, 10, 40, 30, 20]), np.array([7, 5, 9, 6, 8]), paths, counts, 4
    )
    assert [row.tolist() for row in tree.children.rows()[5:]] == [
        [0, 4],
        [5, 2],
        [3, 6],
        [7, 1],
    ]
    assert tree.greatest_counts[5:].tolist() == [
        [1, 1, 4, 0],
        [2, 300, 4, 1],
        [5, 300, 4, 1],
        [5, 300, 4, 9],
    ]
    assert (tree.least_norms[5:].tolist(), tree.least_ids[5:].tolist()) == (
        [7, 7, 6, 5],
        [20, 20, 20, 10],
    )


def test_upper_bounds_hold_and_prune_most_candidates():
    rng, num_topics = np.random.default_rng(33), 8

    def sample_topic_terms(topic, size):
        return np.unique(topic + num_topics * np.minimum(rng.zipf(1.3, size) - 1, 99))

    paths = make_ragged(
        [sample_topic_terms(doc_id % num_topics, 20) for doc_id in range(4_000)]
    )
    counts = rng.integers(1, 5, len(paths.values))
    tree = DocumentTree.of(
        np.arange(4_000), rng.integers(50, 200, 4_000), paths, counts, 800
    )
    query_batch = QueryBatch(
        make_ragged([sample_topic_terms(topic, 8) for topic in range(num_topics)]),
        1_000 + 5 * np.arange(800),
        8,
    )
    top_k = TopKResults(num_topics, 10)
    nodes = np.arange(len(tree.least_ids))
    # Scoring only the documents in each query's topic would take 4,000 evaluations; a full scan would take 32,000.
    assert tree.search(query_batch, top_k) < 2_500
    for query in range(num_topics):
        bounds = tree.bounds(query_batch, np.full(len(nodes), query), nodes)
        assert (bounds[tree.children.owners] >= bounds[tree.children.values]).all()
        assert (
            top_k.ids[query].tolist()
            == np.argsort(-bounds[:4_000], kind="stable")[:10].tolist()
        )


@pytest.mark.parametrize(
    ("k", "k1", "b", "pass_bytes"), [(10, 8, 90, 1 << 20), (3, 12, 0, 2_000)]
)
def test_matches_brute_force_with_multiple_trees_blocks_and_passes(
    spark, monkeypatch, k, k1, b, pass_bytes
):
    monkeypatch.setattr(ranking, "_BLOCK_TERMS", 400)
    rng = random.Random(34)
    texts = [prose(rng, rng.randint(1, 25)) for _ in range(6_000)]
    docs = list(zip(rng.sample(range(-100, 10_000), 9_000), texts + [texts[0]] * 3_000))
    query_rows = list(
        enumerate(
            [texts[0], "the", *(prose(rng, rng.randint(1, 12)) for _ in range(30))]
        )
    )
    hits = search(
        spark, docs, query_rows, k, k1_tenths=k1, b_percent=b, pass_bytes=pass_bytes
    )
    assert hits == brute_force_bm25(docs, query_rows, k, k1, b)


def test_initial_threshold_admits_only_better_hits_and_is_excluded_from_results():
    top_k = TopKResults(2, 3)
    query_indices = np.zeros(4, np.int64)
    top_k.start_from(np.array([0]), np.array([50]), np.array([7]))
    assert top_k.admit(
        query_indices, np.array([49, 50, 50, 51]), np.array([1, 8, 6, 9])
    ).tolist() == [0, 0, 1, 1]
    top_k.add(np.array([0, 0, 1]), np.array([50, 51, 1]), np.array([6, 9, 4]))
    assert top_k.ids[top_k.taken].tolist() == [9, 6, 4]


def test_sampled_thresholds_preserve_results_and_prune_most_hits_across_tasks(
    spark, monkeypatch
):
    rng = random.Random(36)
    captured_hits = []
    original_ranked = ranking._ranked
    texts = [prose(rng, rng.randint(5, 25)) for _ in range(4_000)]
    docs = list(
        zip(rng.sample(range(10_000), 6_001), [*texts, *[texts[0]] * 2_000, "Needle7"])
    )
    query_rows = list(
        enumerate(
            [texts[0], "needle7", "unheard", *(prose(rng, 12) for _ in range(30))]
        )
    )
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").repartition(64)
    monkeypatch.setattr(ranking, "_MIN_SCOUTS", 20)
    monkeypatch.setattr(
        ranking,
        "_ranked",
        lambda hits, k: captured_hits.append(hits) or original_ranked(hits, k),
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "128"}):
        hits = ranking.rank_documents(
            docs_df, spark.createDataFrame(query_rows, "query_id long, text string"), 3
        )
        assert sorted(map(tuple, hits.collect())) == brute_force_bm25(
            docs, query_rows, 3
        )
        # Three passes: subsample, sample, full corpus. Without thresholds, 64 tasks would each emit 3 hits for 31 queries.
        assert len(captured_hits) == 3
        assert captured_hits[-1].count() < 64 * 3 * 31 / 3


def test_edge_cases(spark):
    long_text = prose(random.Random(35), 100_000) + " echo" * 70_000 + " Needle7"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "École école"),
        (5, "echo école"),
        (5, "echo école"),
        (6, long_text),
    ]
    query_rows = [
        (1, None),
        (2, ""),
        (3, "unheard"),
        (4, "ÉCOLE"),
        (5, "needle7 echo echo"),
        (6, long_text),
    ]
    split_query_rows = [
        *query_rows[:4],
        (5, "needle7 echo"),
        (5, "echo"),
        query_rows[5],
        (None, "echo"),
    ]
    assert search(spark, [*docs, (None, "echo")], split_query_rows) == brute_force_bm25(
        docs, query_rows
    )
    assert (
        search(spark, [], query_rows[:5])
        == search(spark, docs[:3], query_rows[:5])
        == search(spark, docs[:5], [])
        == []
    )


def test_term_in_every_document_has_zero_idf(spark):
    assert search(spark, [(doc_id, "the") for doc_id in range(600)], [(1, "the")]) == []


def test_benchmark_matches_on_sample_data(spark, sample_dir):
    hits = queries.benchmark_matches(spark, sample_dir)
    assert hits.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(hits, run_sql(sample_dir, queries_sql.BENCHMARK_MATCHES))
