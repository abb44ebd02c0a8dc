import numpy as np
import pytest

from stakewatch.llm import nearest, queries, segments
from stakewatch.sources.tables import read_table, table_path


def brute_force_neighbors(query_vectors, candidates, k, by_distance=False):
    hits = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: int(
                ((query - vector) ** 2).sum() if by_distance else query @ vector
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_ids = sorted(
            scores,
            key=lambda vec_id: (
                scores[vec_id] if by_distance else -scores[vec_id],
                vec_id,
            ),
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(hits)


def frame(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def found(hits):
    return sorted(map(tuple, hits.collect()))


@pytest.mark.parametrize("metric", nearest.METRICS)
def test_matches_brute_force_with_multiple_blocks_ties_and_duplicates(spark, metric):
    vectors = np.random.default_rng(1).integers(-2, 3, (600, 21))
    vectors[::3] = vectors[0]
    df = frame(spark, list(enumerate(vectors.tolist())))
    hits = nearest.top_k(
        df.filter("vec_id % 20 = 0"), df, 7, metric=metric, block_values=32 * 20
    )
    candidates = dict(enumerate(vectors))
    assert found(hits) == brute_force_neighbors(
        {i: candidates[i] for i in range(0, 600, 20)},
        candidates,
        7,
        metric != "inner_product",
    )


def test_lower_bounds_never_exceed_distance_and_tighten_with_resolution():
    random_walks = np.random.default_rng(2).normal(size=(200, 64)).cumsum(axis=1)
    exact_distances = ((random_walks[:100] - random_walks[100:]) ** 2).sum(axis=1)
    levels = [
        segments.segment_statistics(random_walks, length) for length in (16, 4, 2)
    ]
    bounds = np.array(
        [((level[:100] - level[100:]) ** 2).sum(axis=1) for level in levels]
        + [exact_distances]
    )
    assert (np.diff(bounds, axis=0) > -1e-6).all()
    assert np.median(bounds[0] / exact_distances) > 0.8


@pytest.mark.parametrize("metric", nearest.METRICS)
def test_prunes_most_blocks_and_candidates_for_clustered_vectors(spark, metric):
    rng = np.random.default_rng(7)
    vectors = rng.normal(rng.normal(0, 100, (50, 64)).repeat(160, axis=0), 15).astype(
        int
    )
    df = frame(spark, list(enumerate(vectors.tolist())))
    accumulator = nearest.create_pruning_accumulator(spark)
    hits = nearest.top_k(
        df.filter("vec_id % 100 = 0"),
        df,
        metric=metric,
        block_values=64 * 250,
        tally=accumulator,
    )
    candidates = dict(enumerate(vectors))
    query_vectors = {vec_id: candidates[vec_id] for vec_id in range(0, 8_000, 100)}
    assert found(hits) == brute_force_neighbors(
        query_vectors, candidates, 10, metric != "inner_product"
    )
    assert accumulator.value["blocks"] < 0.2 * 80 * 8_000
    assert 0 < accumulator.value["segments of 4"] < 0.05 * 80 * 8_000


def test_supports_large_values_and_raises_only_on_result_overflow(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [2e6, 0.0]), (2, [0.5, 0.0])]
    frame(spark, rows, "float").write.parquet(table_path(str(tmp_path), "embeddings"))
    assert found(queries.top_inner_products(spark, str(tmp_path))) == [
        (0, 1, 1, 2_000_000 << 20),
        (0, 2, 2, 1 << 19),
    ]

    df = frame(
        spark,
        [
            (0, [2**40, 2**40]),
            (1, [2**60 + 1, -(2**60)]),
            (2, [0, 2]),
            (3, [-(2**60), 0]),
        ],
    )
    assert found(nearest.top_k(df.filter("vec_id = 0"), df, 2)) == [
        (0, 1, 2, 2**41),
        (0, 2, 1, 2**40),
    ]
    with pytest.raises(Exception, match="does not fit a long"):
        found(nearest.top_k(df.filter("vec_id = 0"), df, 3))


def test_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [nan]),
        (7, [inf]),
    ]
    df = frame(spark, [*rows, (None, [9.0, 9.0]), (8, [1e200])], "double").selectExpr(
        "*", "1 AS score", "2 AS id"
    )
    hits = nearest.top_k(df.filter("vec_id IN (1, 4, 6)"), df)
    assert found(hits) == [(1, 1, 8, 1e200), (1, 2, 2, 3.0), (1, 3, 3, 0.0)]
    assert nearest.top_k(df.limit(0), df).isEmpty()
    assert nearest.top_k(df, df.limit(0)).isEmpty()


def test_top_inner_products_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").collect()
    vectors = {
        row.vec_id: np.floor(1024 * np.array(row.embedding)).astype(np.int64)
        for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    hits = queries.top_inner_products(spark, sample_dir)
    assert hits.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert found(hits) == brute_force_neighbors(query_vectors, vectors, 10)
