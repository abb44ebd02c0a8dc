import numpy as np

from stakewatch.llm import links, queries
from stakewatch.llm.embedding_dedup import (
    hadamard_transform,
    find_near_duplicate_vectors,
)
from stakewatch.sources.tables import table_path
from tests.llm.texts import expected_clusters

SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_duplicate_clusters(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS digest", "0 AS kept"
    )
    return sorted(
        map(
            tuple, find_near_duplicate_vectors(df, within="label", **options).collect()
        ),
        key=lambda r: r[0] or -1,
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_hadamard_is_orthogonal():
    transform = hadamard_transform(np.eye(16))
    assert (np.abs(transform) == 1).all()
    assert (transform @ transform.T == 16 * np.eye(16)).all()


def test_dense_clusters_exact_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(400, 48)))
    vectors[:130] = vectors[0] + 0.01 * rng.normal(size=(130, 48))
    vectors[130:150] = vectors[5]
    angles = 0.25 * np.arange(12)
    vectors[150:162] = np.outer(np.cos(angles), np.eye(48)[0]) + np.outer(
        np.sin(angles), np.eye(48)[1]
    )
    labels = [int(i % 10 == 9 and i < 150) for i in range(400)]
    ids = rng.permutation(400).tolist()
    cosines = unit(vectors) @ unit(vectors).T
    expected = expected_clusters(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.93
    )
    assert (
        collect_duplicate_clusters(
            spark, list(zip(ids, vectors.tolist(), labels)), block_values=64 * 25
        )
        == expected
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(4)
    base, noise = unit(rng.normal(size=(2, 1_000, 64)))
    orthogonal = unit(noise - base * (noise * base).sum(axis=1, keepdims=True))
    cosine = np.repeat([0.9301, 0.9299], 500)[:, None]
    vectors = np.vstack(
        [base, 3 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    )
    n_links = np.array(
        [
            row[1]
            for row in collect_duplicate_clusters(
                spark, [(i + 1, v, 0) for i, v in enumerate(vectors.tolist())]
            )
        ]
    )
    assert n_links[:500].mean() >= 0.98
    assert not n_links[500:1_000].any()


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 1.0, 1.0, 1.0], 0),
        (2, [2.0, 0.0, 0.0, 0.0], 0),
        (3, [0.0, 1.0, 0.0, 0.0, 1e-6], 0),
    ]
    assert collect_duplicate_clusters(spark, rows, threshold=0.5) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_query_finds_injected_duplicates_and_fetches_few_other_vectors(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3_000, 64)).astype(np.float32)
    vectors[100:200] = vectors[:100] + 0.2 * vectors[100:200]
    labels = [i % 2 if i < 190 else 7 for i in range(3_000)]
    embeddings_df = spark.createDataFrame(
        zip(range(3_000), vectors.tolist(), labels), SCHEMA.replace("double", "float")
    )
    embeddings_df.write.parquet(table_path(str(tmp_path), "embeddings"))
    tile_inputs, map_tiles = [], links.map_tiles
    monkeypatch.setattr(
        links,
        "map_tiles",
        lambda entries, *args: tile_inputs.append(entries) or map_tiles(entries, *args),
    )

    unit_vectors = unit(vectors.astype(float))
    is_match = (
        (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    ).tolist()
    actual = sorted(
        map(tuple, queries.duplicate_embeddings(spark, str(tmp_path)).collect())
    )
    assert actual == expected_clusters(list(range(3_000)), lambda a, b: is_match[a][b])
    assert sum(row[1] for row in actual) == 180
    assert "vector" not in tile_inputs[0].columns
    assert tile_inputs[1].count() < 0.05 * tile_inputs[0].count()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [2.0], 1),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
    ]
    assert collect_duplicate_clusters(spark, [*rows, (None, [1.0, 0.0], 1)]) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in [3, 4, *range(10, 22)]),
    ]
    assert collect_duplicate_clusters(spark, []) == []
