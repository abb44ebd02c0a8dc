import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stakewatch.llm import jaccard, queries
from stakewatch.llm.shingles import Shingler
from stakewatch.sources.tables import read_table
from tests.llm.texts import documents, expected_clusters, prose, words


def brute_force_clusters(ids, texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return expected_clusters(ids, is_similar)


def found(clusters_df):
    return sorted(map(tuple, clusters_df.collect()))


def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 150)
    passage = words(rng, 70)
    long_doc = words(rng, 400)
    near_duplicates = [
        [word if rng.random() > 0.012 else "changed" for word in base]
        for _ in range(120)
    ]
    shared_prefix_docs = [passage + words(rng, rng.randint(3, 60)) for _ in range(80)]
    chain = [long_doc[start : start + 200] for start in range(0, 200, 15)]
    texts = list(
        map(" ".join, near_duplicates + shared_prefix_docs + chain + [base] * 30)
    )
    rng.shuffle(texts)
    clusters_df = jaccard.find_similar_documents(
        documents(spark, texts), block_words=512 * 20
    )
    assert found(clusters_df) == brute_force_clusters(list(range(len(texts))), texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    vocab = [f"w{i}" for i in range(60_000)]
    word_lists = [
        vocab[:14],
        vocab[:12],
        vocab[20:34],
        vocab[20:31],
        vocab[100:],
        vocab[100:30_000],
    ]
    clusters_df = jaccard.find_similar_documents(
        documents(spark, map(" ".join, [*word_lists, vocab[200:]]))
    )
    assert [(row[1], row[2]) for row in found(clusters_df)] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (0, 3),
        (1, 4),
        (0, 5),
        (1, 4),
    ]


def test_pruning_drops_unlikely_pairs_early():
    assert jaccard.similarity_posterior(0, 0, 0.8) == pytest.approx(0.2)
    assert jaccard.similarity_posterior(1, 1, 0.8) == pytest.approx(1 - 0.8**2)
    min_matches = jaccard.BayesianJoin(Shingler(), 0.8, 6, 1e-5).least_matches
    assert list(min_matches) == [32, 64, 96, 128, 160, 192]
    assert 0.4 < min_matches[32] / 32 < min_matches[192] / 192 < 0.7


def test_minhash_signatures_estimate_jaccard_similarity():
    vocab = [f"w{i}" for i in range(1_504)]
    shingler = Shingler(hashes=1_024)
    texts = pa.array([" ".join(vocab[:1_004]), " ".join(vocab[500:])])
    first, second = shingler.signatures(shingler.shingles(shingler.words(texts)))
    assert np.mean(first == second) == pytest.approx(1 / 3, abs=0.05)


def test_handles_edge_case_rows(spark):
    text = prose(random.Random(6), 40)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two WORDS "),
        (7, "two"),
    ]
    rows += [(8, text), (8, text), (9, text + " more"), (None, text)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS node", "2 AS `a.b`", "3 AS kept"
    )
    clusters_df = jaccard.find_similar_documents(docs_df)
    assert found(clusters_df.filter("doc_id IS NOT NULL")) == brute_force_clusters(
        *map(list, zip(*rows[:-1]))
    )
    assert found(clusters_df.filter("doc_id IS NULL")) == [(None, 0, None, True)]
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
    ]
    assert jaccard.drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_dedup_with_repeated_ids_is_deterministic_and_drops_only_true_duplicates(spark):
    rng = random.Random(7)
    first, second, third = (prose(rng, 80) for _ in range(3))
    expected_rows = [
        (1, first, "a"),
        (2, second, "a"),
        (2, third, "a"),
        (3, "", "a"),
        (3, "", "a"),
        (3, None, "a"),
    ]
    rows = [
        *expected_rows,
        (2, first + " more", "a"),
        (2, second, "b"),
        (2, third + " more", "a"),
        (4, second, "a"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    results = [
        Counter(map(tuple, jaccard.drop_near_duplicates(df).collect()))
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert results[0] == results[1]
    assert Counter(
        (row[0], row[1] and row[1][:99]) for row in results[0].elements()
    ) == Counter((row[0], row[1] and row[1][:99]) for row in expected_rows)


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    deduped_df = jaccard.drop_near_duplicates(
        spark.createDataFrame(enumerate("aba"), "doc_id long, text string")
    )
    assert sorted(map(tuple, deduped_df.collect())) == [(0, "a"), (1, "b")]
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_sample_data_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert found(
        queries.duplicate_documents(spark, sample_dir)
    ) == brute_force_clusters(list(ids), texts)
