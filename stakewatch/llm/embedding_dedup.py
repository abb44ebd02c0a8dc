"""Near-duplicate vector detection with cross-polytope LSH (Andoni et al., 2015).

Each hash rotates a vector with three rounds of sign flips and fast Hadamard transforms, and returns the
nearest signed axis. A hash table's bucket key concatenates several hashes. All but the last form the routing key,
which assigns the entry to a task. Multi-probe lookups on the last hash's next-nearest axes stay within that task,
so they need no shuffle. Entries omit the vector and hold only its axes and a 128-bit sign sketch, which filters out
nearly all unrelated pairs. The remaining candidates are joined to their vectors and verified by cosine similarity
in double precision.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm import links
from stakewatch.llm.ragged import Ragged
from stakewatch.llm.runtime import column, model_udf, with_fields
from stakewatch.llm.vectors import to_matrix, row_products, squared_norm
from stakewatch.operators.relational import skew_safe_join
from stakewatch.sources.folders import materialize

_ROUNDS, _MIN_WIDTH = 3, 16
_VALUES_PER_BATCH = 1 << 18
_NUM_TRIAL_PAIRS = 4_000
# Sketch size in bits, and the sketch filter's allowed false negative rate for pairs exactly at the threshold.
_SKETCH_BITS, _SKETCH_LOSS = 128, 1e-4
_LSH_SCHEMA = (
    "struct<sketch: binary, codes: array<struct<route: long, probes: binary>>>"
)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result, stride = values.copy(), 1
    while stride < len(values):
        pairs = result.reshape(len(values) // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return Ragged(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]).to_binary()


def _max_hamming_distance(threshold: float) -> int:
    """Return the sketch Hamming distance cutoff that retains all but ``_SKETCH_LOSS`` of the pairs at ``threshold``."""
    flip_prob = math.acos(threshold) / math.pi
    bits = _SKETCH_BITS
    pmf = (
        math.comb(bits, count) * flip_prob**count * (1 - flip_prob) ** (bits - count)
        for count in range(bits + 1)
    )
    return sum(cdf < 1 - _SKETCH_LOSS for cdf in itertools.accumulate(pmf))


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH family with ``tables`` hash tables of ``hashes`` hashes each. The last hash probes ``probes`` axes."""

    width: int
    hashes: int
    probes: int
    tables: int = 1
    seed: int = 0

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = _ROUNDS, self.width, self.tables, self.hashes, 1
        return np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)

    def codes(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the routing key (packed leading hashes) and probe axes (nearest first) per vector and table."""
        routes = np.zeros((len(unit_vectors), self.tables), np.int64)
        probes = np.zeros((len(unit_vectors), self.tables, self.probes), np.int32)
        batch_size = max(1, _VALUES_PER_BATCH // self._signs[0].size)
        for start in range(0, len(unit_vectors), batch_size):
            rows = slice(start, start + batch_size)
            rotated = unit_vectors[rows].T.astype(np.float32)[:, None, None, :]
            for signs in self._signs:
                rotated = hadamard_transform(rotated * signs)
            rotated = rotated.transpose(3, 1, 2, 0)
            leading = rotated[:, :, :-1]
            last = rotated[:, :, -1]
            for axis in np.moveaxis(
                self._signed(leading, np.abs(leading).argmax(axis=-1, keepdims=True)),
                2,
                0,
            ):
                routes[rows] = routes[rows] * 2 * self.width + axis[..., 0]
            probes[rows] = self._signed(
                last,
                np.argsort(-np.abs(last), axis=-1, kind="stable")[..., : self.probes],
            )
        return routes, probes

    @staticmethod
    def _signed(rotated: np.ndarray, axes: np.ndarray) -> np.ndarray:
        return 2 * axes + (np.take_along_axis(rotated, axes, -1) < 0)

    @staticmethod
    def meet(
        routes: np.ndarray,
        probes: np.ndarray,
        query_idx: np.ndarray,
        target_idx: np.ndarray,
    ) -> np.ndarray:
        """Return whether each query probes its target's bucket in a single hash table."""
        return (routes[query_idx] == routes[target_idx]) & (
            probes[query_idx] == probes[target_idx, :1]
        ).any(axis=1)

    def for_recall(self, threshold: float, recall: float) -> "CrossPolytope":
        """Return a copy with enough hash tables to reach ``recall`` for pairs exactly at ``threshold``."""
        noise = np.random.default_rng(self.seed).normal(
            size=(2, _NUM_TRIAL_PAIRS, self.width)
        )
        first = _l2_normalize(noise[0])
        orthogonal = _l2_normalize(
            noise[1] - first * np.einsum("ij,ij->i", noise[1], first)[:, None]
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
        routes, probes = replace(self, tables=1).codes(np.vstack([first, second]))
        trial_idx = np.arange(_NUM_TRIAL_PAIRS)
        collision_prob = (
            self.meet(
                routes[:, 0], probes[:, 0], trial_idx, trial_idx + _NUM_TRIAL_PAIRS
            ).sum()
            + 1
        ) / (_NUM_TRIAL_PAIRS + 2)
        return replace(
            self, tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's rotated sign bits, packed into bytes.

        The expected fraction of bits in which two sketches differ is the angle between the vectors divided by pi.
        """
        shape = _ROUNDS, self.width, math.ceil(_SKETCH_BITS / self.width), 1
        rotated = unit_vectors.T.astype(np.float32)[:, None, :]
        for signs in np.random.default_rng([self.seed, 1]).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard_transform(rotated * signs)
        return np.packbits(
            rotated.reshape(-1, len(unit_vectors))[:_SKETCH_BITS].T > 0, axis=1
        )

    @property
    def _axis_type(self) -> np.dtype:
        return np.min_scalar_type(2 * self.width - 1)

    def entries(self, vectors: pa.Array) -> pa.Array:
        """Return one struct per vector, with its sketch and a list of each table's routing key and probes."""
        unit_vectors = _l2_normalize(to_matrix(vectors, self.width, np.float64))
        routes, probes = self.codes(unit_vectors)
        axes = _to_binary_array(probes.reshape(-1, self.probes).astype(self._axis_type))
        table_codes = pa.StructArray.from_arrays(
            [routes.ravel(), axes], ["route", "probes"]
        )
        codes = pa.ListArray.from_arrays(
            np.arange(len(routes) + 1, dtype=np.int32) * self.tables, table_codes
        )
        return pa.StructArray.from_arrays(
            [_to_binary_array(self.sketches(unit_vectors)), codes], ["sketch", "codes"]
        )

    def candidates(self, tiles: pa.Table, threshold: float) -> Iterator[links.Pairs]:
        """Yield the pairs in ``tiles`` whose smaller key probes the other's bucket and that pass the sketch filter."""
        probe_axes = Ragged.of_bytes(
            tiles["probes"].chunk(0), self._axis_type
        ).values.reshape(-1, self.probes)
        sketch_words = (
            Ragged.of_bytes(tiles["sketch"].chunk(0), np.uint64)
            .values.reshape(len(probe_axes), -1)
            .T.copy()
        )
        keys, (own_side, opposite_side) = tiles[
            "key"
        ].to_numpy(), links.compute_side_keys(tiles)
        # Keys are sorted within each bucket, so a query's targets are a suffix of the bucket.
        ranks = np.unique(keys, return_inverse=True)[1]
        sort_keys = (own_side * 2 * self.width + probe_axes[:, 0]) * len(keys) + ranks
        order = np.argsort(sort_keys)
        probe_keys = (opposite_side[:, None] * 2 * self.width + probe_axes) * len(keys)
        low, high = (
            np.searchsorted(sort_keys[order], (probe_keys + rank).ravel())
            for rank in (ranks[:, None] + 1, len(keys))
        )
        max_distance = _max_hamming_distance(threshold)
        for query_idx, positions in links.iter_range_pairs(
            np.repeat(np.arange(len(keys)), self.probes), low, high
        ):
            target_idx = order[positions]
            is_close = (
                sum(
                    np.bitwise_count(word[query_idx] ^ word[target_idx])
                    for word in sketch_words
                )
                <= max_distance
            )
            yield query_idx[is_close], target_idx[is_close]

    def verified(self, tiles: pa.Table, threshold: float) -> Iterator[links.Pairs]:
        """Yield candidates with cosine similarity of at least ``threshold``. Only the first table to find a pair emits it."""
        unit_vectors = _l2_normalize(to_matrix(tiles["vector"], self.width, np.float64))
        nodes, groups, table_ids = (
            tiles[name].to_numpy() for name in ("node", "group", "table")
        )
        routes = np.zeros((self.tables, len(unit_vectors)), np.int64)
        probes = np.zeros((self.tables, len(unit_vectors), self.probes), np.int32)
        is_hashed = np.zeros(len(unit_vectors), bool)
        for query_idx, target_idx in self.candidates(tiles, threshold):
            is_eligible = (nodes[query_idx] != nodes[target_idx]) & (
                groups[query_idx] == groups[target_idx]
            )
            query_idx = query_idx[is_eligible]
            target_idx = target_idx[is_eligible]
            is_similar = (
                row_products(unit_vectors, unit_vectors, query_idx, target_idx)
                >= threshold
            )
            query_idx = query_idx[is_similar]
            target_idx = target_idx[is_similar]
            # Few rows reach this point, so rehashing them is cheaper than shuffling every table's codes.
            unhashed_idx = np.unique(
                np.concatenate(
                    [
                        query_idx[~is_hashed[query_idx]],
                        target_idx[~is_hashed[target_idx]],
                    ]
                )
            )
            routes[:, unhashed_idx], probes[:, unhashed_idx] = (
                codes.swapaxes(0, 1) for codes in self.codes(unit_vectors[unhashed_idx])
            )
            is_hashed[unhashed_idx] = True
            for earlier_table in range(self.tables - 1):
                is_first = (table_ids[query_idx] <= earlier_table) | ~self.meet(
                    routes[earlier_table], probes[earlier_table], query_idx, target_idx
                )
                query_idx = query_idx[is_first]
                target_idx = target_idx[is_first]
            yield query_idx, target_idx


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    recall: float = 0.995,
    probes: int = 8,
    block_values: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, optionally grouped by the ``within`` column.

    Returns one row per input row: the id, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether the row has that id). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability ``recall`` at any input size,
    and more similar pairs with higher probability. Exact duplicates are always linked, and are hashed and compared
    only once. Buckets with more than ``block_values`` vector elements are split across tasks rather than truncated.
    Each hash table uses enough hashes for the largest group to fill its buckets to half that limit, and each extra
    hash roughly doubles the number of tables: at 64 dimensions there are 8 for groups of up to half a million rows,
    and 16 for up to 67 million.

    A row is never linked if its id, ``within`` value or vector is null, the vector is zero or empty,
    or any element is null or non-finite. Repeated rows are treated as exact duplicates; different vectors
    with the same id share their links. Shorter vectors are zero-padded, other columns are ignored,
    and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < probes <= _MIN_WIDTH):
        raise ValueError(
            f"threshold must be in (0, 1], recall in (0, 1) and probes from 1 to {_MIN_WIDTH}"
        )
    group_key = column(within) if within else F.lit(0)
    input_df = vectors.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
        group_key.alias("group"),
    )
    norm_sq = squared_norm(F.col("vector"))
    is_valid = (
        F.col("id").isNotNull()
        & F.col("group").isNotNull()
        & (norm_sq > 0)
        & (norm_sq < float("inf"))
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "group", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    input_df = input_df.withColumn("digest", F.when(is_valid, digest))
    nodes = materialize(
        input_df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.first(F.xxhash64("group")).alias("group"),
            F.first("vector").alias("vector"),
        )
    )
    group_stats = nodes.groupBy("group").agg(
        F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")
    )
    max_group_size, max_dim = group_stats.agg(F.max("rows"), F.max("width")).first()
    width = max(_MIN_WIDTH, 1 << ((max_dim or 1) - 1).bit_length())
    num_routing_hashes = max(
        1,
        math.ceil(
            math.log(2 * (max_group_size or 1) * width / block_values, 2 * width)
        ),
    )
    lsh = CrossPolytope(width, num_routing_hashes + 1, probes, seed=seed).for_recall(
        threshold, recall
    )

    hash_udf = model_udf(vectors.sparkSession, lsh, CrossPolytope.entries, _LSH_SCHEMA)
    keyed_df = nodes.withColumn("key", F.col("digest.high")).drop("digest")
    hashed_df = with_fields(keyed_df, hash_udf("vector"), "sketch", "codes")
    hashed_df = materialize(hashed_df.select("key", "group", "sketch", "codes"))
    entries = hashed_df.select(
        "*", F.posexplode("codes").alias("table", "code")
    ).select(
        "key",
        "table",
        "sketch",
        "code.probes",
        F.xxhash64("group", "table", "code.route").alias("bucket"),
        F.lit(width).alias("load"),
    )
    oversized_buckets = materialize(
        links.count_bucket_blocks(entries, block_values).filter(F.col("blocks") > 1)
    )
    tiled_df = links.replicate_to_tiles(
        skew_safe_join(entries, oversized_buckets, ["bucket"], "left"), "key"
    )
    candidates_df = links.map_tiles(
        tiled_df,
        lambda tiles: links.filter_paired_rows(tiles, lsh.candidates(tiles, threshold)),
        tiled_df.schema,
    )
    links_df = links.map_tiles(
        materialize(candidates_df).join(keyed_df, "key"),
        lambda tiles: links.summarize_links(tiles, lsh.verified(tiles, threshold)),
        links.FOUND,
    )
    return links.assign_components(input_df, nodes, links_df).withColumnRenamed(
        "id", id_column
    )
