"""Upper bounds on vector similarity scores from segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of length ``l``. Per segment, their squared distance is at least
``l * ((mean - mean')^2 + (std - std')^2)``. The norms are known, so this also gives an upper bound on
the inner product. A candidate is pruned if its bound is below the query's *threshold*, the k-th best score so
far. Candidates that pass the finest level are scored exactly. Candidates with similar statistics are
clustered into *regions*, so that a single bound can prune a whole region.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakewatch.llm.vectors import to_matrix, row_products

_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 512, 2_048
_ROUNDING_TOLERANCE = 1e-9
_LLOYD_ITERATIONS = 4
# Above this fraction of unpruned pairs, one dense matrix product is cheaper than gathering the pairs.
_DENSE_FRACTION = 1 / 32
_INT64_INFO = np.iinfo(np.int64)

# Overflow is safe to ignore: the bound becomes NaN, which never prunes a candidate.
_ignore_float_errors = np.errstate(over="ignore", invalid="ignore")


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment, scaled to preserve the row's norm.

    The distance between two result rows is a lower bound for the original vectors, and their inner product
    is an upper bound.
    """
    segments = vectors.reshape(len(vectors), -1, segment_length).astype(np.float64)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


@dataclass(frozen=True)
class Block:
    """A batch of vectors with their ids, squared ``norms`` and segment statistics per level, coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    def __getitem__(self, rows) -> "Block":
        return Block(
            self.ids[rows],
            self.vectors[rows],
            self.norms[rows],
            [level[rows] for level in self.levels],
        )


class Regions(NamedTuple):
    """Bounding balls around the candidates' finest-level statistics, with the maximum squared norm in each."""

    centres: np.ndarray
    radii: np.ndarray
    norms: np.ndarray


@_ignore_float_errors
def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    chunks = np.array_split(points, math.ceil(len(points) / _CANDIDATES_AT_ONCE))
    nearest = np.concatenate(
        [
            (2 * chunk @ centres.T - _squared_norms(centres)).argmax(axis=1)
            for chunk in chunks
        ]
    )
    return nearest, np.sqrt(_squared_norms(points - centres[nearest]))


@_ignore_float_errors
def fit_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Fit k-means centres with Lloyd's algorithm, and order them so that nearby centres are adjacent.

    Farthest-first initialization ensures that no cluster is left without a centre.
    """
    seed_indices = [0]
    min_sq_dists = np.full(len(points), np.inf)
    sq_norms = _squared_norms(points)
    for _ in range(count - 1):
        min_sq_dists = np.fmin(
            min_sq_dists,
            sq_norms
            + sq_norms[seed_indices[-1]]
            - 2 * (points @ points[seed_indices[-1]]),
        )
        min_sq_dists[seed_indices[-1]] = 0
        seed_indices.append(min_sq_dists.argmax())
    centres = points[seed_indices]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = nearest_centres(points, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        non_empty, sizes = np.unique(nearest, return_counts=True)
        centres = sums[non_empty] / sizes[:, None]
    for i in range(1, len(centres)):
        closest = i + _squared_norms(centres[i:] - centres[i - 1]).argmin()
        centres[[i, closest]] = centres[[closest, i]]
    return centres


class Hits(NamedTuple):
    """Search results as parallel arrays of query row, candidate id and score (``gains``)."""

    rows: np.ndarray
    ids: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class TopKSearch:
    """Top-k search over in-memory candidates. Higher scores are better."""

    k: int
    by_distance: bool
    segment_lengths: tuple[int, ...]
    width: int
    dtype: type

    @_ignore_float_errors
    def block(
        self, vectors: pa.Array | pa.ChunkedArray, ids: np.ndarray | None = None
    ) -> Block:
        vectors = to_matrix(vectors, self.width, self.dtype)
        levels = [
            segment_statistics(vectors, length) for length in self.segment_lengths
        ]
        return Block(
            np.arange(len(vectors)) if ids is None else ids,
            vectors,
            _squared_norms(vectors.astype(float)),
            levels,
        )

    def _gain(
        self, products: np.ndarray, query_norms: np.ndarray, candidate_norms: np.ndarray
    ) -> np.ndarray:
        return (
            2 * products - query_norms[:, None] - candidate_norms
            if self.by_distance
            else products
        )

    @_ignore_float_errors
    def reachable(
        self, queries: Block, thresholds: np.ndarray, regions: Regions
    ) -> np.ndarray:
        """Return a query-by-region mask of the regions that may hold a candidate meeting the query's threshold."""
        products = queries.levels[-1] @ regions.centres.T
        norms = queries.norms[:, None]
        norm_sums = norms + _squared_norms(regions.centres)
        centre_distances = np.sqrt(
            np.maximum(norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * products, 0)
        )
        bounds = -(np.maximum(centre_distances - regions.radii, 0) ** 2)
        if not self.by_distance:
            bounds = np.minimum(
                (norms + regions.norms + bounds) / 2,
                products + np.sqrt(norms) * regions.radii,
            )
        return ~(
            bounds + _ROUNDING_TOLERANCE * (norm_sums + regions.norms)
            < thresholds[:, None]
        )

    def _contenders(
        self, queries: Block, thresholds: np.ndarray, chunk: Block, metrics: Counter
    ) -> tuple[np.ndarray, ...]:
        """Return the query and candidate indices of the pairs that may meet the query's threshold.

        Pairs are pruned by their bound at each level and then, if many remain, by their float64 score.
        """
        cutoffs = thresholds[:, None] - _ROUNDING_TOLERANCE * (
            queries.norms[:, None] + chunk.norms
        )
        mask = queries.ids[:, None] != chunk.ids
        rows = np.arange(len(thresholds))
        cols = np.arange(len(chunk.ids))
        metrics["regions"] += mask.size
        for length, query_stats, chunk_stats in zip(
            self.segment_lengths, queries.levels, chunk.levels
        ):
            mask &= ~(
                self._gain(
                    query_stats[rows] @ chunk_stats[cols].T,
                    queries.norms[rows],
                    chunk.norms[cols],
                )
                < cutoffs
            )
            metrics[f"segments of {length}"] += int(np.count_nonzero(mask))
            row_mask = mask.any(axis=1)
            col_mask = mask.any(axis=0)
            if not (row_mask.all() and col_mask.all()):
                remaining = np.ix_(row_mask, col_mask)
                rows = rows[row_mask]
                cols = cols[col_mask]
                mask = mask[remaining]
                cutoffs = cutoffs[remaining]
        if np.count_nonzero(mask) > _DENSE_FRACTION * mask.size:
            products = (
                queries.vectors[rows].astype(float)
                @ chunk.vectors[cols].astype(float).T
            )
            mask &= ~(
                self._gain(products, queries.norms[rows], chunk.norms[cols]) < cutoffs
            )
        row_indices, col_indices = np.nonzero(mask)
        return rows[row_indices], cols[col_indices]

    def _exact(
        self, queries: Block, chunk: Block, rows: np.ndarray, cols: np.ndarray
    ) -> np.ndarray:
        """The gains of the listed pairs. One that does not fit a long becomes the nearest that does."""
        left, right = queries.vectors, chunk.vectors
        scores = row_products(left, right, rows, cols)
        magnitude_bounds = np.sqrt(queries.norms[rows] * chunk.norms[cols])
        if self.by_distance:
            scores = (
                2 * scores - _squared_norms(left)[rows] - _squared_norms(right)[cols]
            )
            magnitude_bounds = (
                2 * magnitude_bounds + queries.norms[rows] + chunk.norms[cols]
            )
        if self.dtype is not np.int64:
            return np.nan_to_num(scores, nan=-np.inf, posinf=np.inf, neginf=-np.inf)
        for pair in np.flatnonzero(magnitude_bounds >= 2.0**62):
            a = left[rows[pair]].astype(object)
            b = right[cols[pair]].astype(object)
            scores[pair] = min(
                max(
                    -((a - b) @ (a - b)) if self.by_distance else a @ b,
                    -_INT64_INFO.max,
                ),
                _INT64_INFO.max,
            )
        return scores

    def _scan(
        self,
        queries: Block,
        thresholds: np.ndarray,
        candidates: Block,
        top_hits: Hits,
        metrics: Counter,
    ) -> Hits:
        """Merge the best ``candidates`` into ``top_hits``, updating ``thresholds`` in place."""
        # If any threshold is unset, start with small chunks to establish it before most candidates are scanned.
        start = 0
        size = (
            min(4 * self.k, _CANDIDATES_AT_ONCE)
            if np.isinf(thresholds).any()
            else _CANDIDATES_AT_ONCE
        )
        while start < len(candidates.ids):
            chunk = candidates[start : start + size]
            rows, cols = self._contenders(queries, thresholds, chunk, metrics)
            if len(rows):
                new_hits = (
                    rows,
                    chunk.ids[cols],
                    self._exact(queries, chunk, rows, cols),
                )
                rows, ids, scores = map(np.concatenate, zip(top_hits, new_hits))
                order = np.lexsort((ids, -scores, rows))
                ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
                kth = order[ranks == self.k - 1]
                top_k = order[ranks < self.k]
                # A score clamped at the lower int64 limit overstates the true score, so it cannot be a threshold.
                kth = kth[scores[kth] != -_INT64_INFO.max]
                thresholds[rows[kth]] = np.maximum(thresholds[rows[kth]], scores[kth])
                top_hits = Hits(rows[top_k], ids[top_k], scores[top_k])
            start = start + size
            size = min(2 * size, _CANDIDATES_AT_ONCE)
        return top_hits

    @_ignore_float_errors
    def best(
        self,
        queries: Block,
        thresholds: np.ndarray,
        blocks: list[Block],
        regions: Regions,
        metrics: Counter,
    ) -> Hits:
        """Return each query's top ``k`` hits that meet its threshold, updating ``thresholds`` in place.

        ``blocks`` holds one block of candidates per region.
        """
        results = [
            Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self.dtype))
        ]
        for start in range(0, len(thresholds), _QUERIES_AT_ONCE):
            rows = np.arange(start, min(start + _QUERIES_AT_ONCE, len(thresholds)))
            reachable, top_hits = (
                self.reachable(queries[rows], thresholds[rows], regions),
                results[0],
            )
            for region in np.flatnonzero(reachable.any(axis=0)):
                active_rows = rows[reachable[:, region]]
                is_active, active_thresholds = (
                    reachable[top_hits.rows - start, region],
                    thresholds[active_rows],
                )
                active_hits, other_hits = (
                    Hits(*(values[mask] for values in top_hits))
                    for mask in (is_active, ~is_active)
                )
                active_hits = active_hits._replace(
                    rows=np.searchsorted(active_rows, active_hits.rows)
                )
                active_hits = self._scan(
                    queries[active_rows],
                    active_thresholds,
                    blocks[region],
                    active_hits,
                    metrics,
                )
                thresholds[active_rows] = active_thresholds
                top_hits = Hits(
                    *map(
                        np.concatenate,
                        zip(
                            other_hits,
                            active_hits._replace(rows=active_rows[active_hits.rows]),
                        ),
                    )
                )
            results.append(top_hits)
        return Hits(*map(np.concatenate, zip(*results)))


def group_by_region(
    candidates: Block, centres: np.ndarray
) -> tuple[list[Block], Regions]:
    """Group ``candidates`` by nearest centre, and return the non-empty groups with their tightest bounding regions."""
    nearest, distances = nearest_centres(candidates.levels[-1], centres)
    order = np.argsort(nearest, kind="stable")
    non_empty, starts = np.unique(nearest[order], return_index=True)
    radii, norms = (
        np.maximum.reduceat(values[order], starts)
        for values in (distances, candidates.norms)
    )
    return [candidates[rows] for rows in np.split(order, starts[1:])], Regions(
        centres[non_empty], radii, norms
    )
