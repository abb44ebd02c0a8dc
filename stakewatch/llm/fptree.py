"""An FP-tree of documents (Han, Pei and Yin, 2000) with branch-and-bound top-k search.

A document's path lists its terms by descending document frequency, so that documents share path prefixes.
Each node stores the maximum frequency of every term and the minimum length norm in its subtree. BM25 increases
with term frequency and decreases with the norm, so scoring a node like a document gives an upper bound for its subtree.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from stakewatch.llm.ragged import Ragged, concat_ranges
from stakewatch.llm.runtime import cuts

_CELLS_PER_BATCH = 1 << 18


class QueryBatch(NamedTuple):
    """The ``terms`` of each query (at least one), per-term ``weights``, and BM25 k1 in tenths as ``saturation``."""

    terms: Ragged
    weights: np.ndarray
    saturation: int


def _ranks_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


class TopKResults:
    """The running top-k documents per query, best first. Empty slots hold the query's score threshold, initially 0."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.zeros((num_queries, k), np.int64)
        self.ids = np.full((num_queries, k), np.iinfo(np.int64).min)
        self._admitted = np.zeros(num_queries, np.int64)

    def start_from(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Seed the given queries' thresholds with their k-th best results from elsewhere. Call before any search."""
        self.scores[query_idx], self.ids[query_idx] = scores[:, None], ids[:, None]

    @property
    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """The query index and zero-based rank of every filled slot."""
        return np.nonzero(np.arange(self.scores.shape[1]) < self._admitted[:, None])

    def admit(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate would outrank its query's k-th result. Ties go to the smaller id."""
        thresholds = self.scores[query_idx, -1]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids < self.ids[query_idx, -1])
        )

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self._admitted += np.bincount(query_idx, minlength=len(self._admitted))
        updated_queries = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(np.repeat(updated_queries, k), query_idx)
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[_ranks_within_groups(query_idx[order]) < k].reshape(-1, k)
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_idx],
            ids[top_idx],
        )


def _common_prefix_lengths(
    paths: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of paths."""
    lengths = np.minimum(paths.lengths[left], paths.lengths[right])
    left_terms, right_terms = (
        paths.values[concat_ranges(paths.starts[side], lengths)]
        for side in (left, right)
    )
    starts = np.cumsum(lengths) - lengths
    mismatches = np.append(np.flatnonzero(left_terms != right_terms), len(left_terms))
    return np.minimum(mismatches[np.searchsorted(mismatches, starts)] - starts, lengths)


def _build_branch_nodes(paths: Ragged) -> list[list[int]]:
    """Return the children of each branch node, with the root last. Branch nodes are numbered after the documents."""
    order = (
        pc.sort_indices(Ragged(paths.values.astype(">u4"), paths.starts).to_binary())
        .to_numpy()
        .astype(np.int64)
    )
    branches, stack = [], [(0, [])]
    for node, prefix_length in zip(
        order.tolist(),
        [*_common_prefix_lengths(paths, order[:-1], order[1:]).tolist(), 0],
    ):
        while stack[-1][0] > prefix_length:
            branches.append([*stack.pop()[1], node])
            node = len(order) + len(branches) - 1
        if stack[-1][0] < prefix_length:
            stack.append((prefix_length, []))
        stack[-1][1].append(node)
    return [*branches, stack[0][1]]


@dataclass(frozen=True)
class DocumentTree:
    """A path-compressed prefix tree. The documents (leaves) are the first nodes and the root is the last."""

    children: Ragged
    greatest_counts: np.ndarray
    least_norms: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        norms: np.ndarray,
        paths: Ragged,
        counts: np.ndarray,
        vocab_size: int,
    ) -> "DocumentTree":
        """Build a tree from paths of ascending term ids below ``vocab_size``. ``counts`` aligns with ``paths.values``."""
        branches = _build_branch_nodes(paths)
        max_counts = np.zeros(
            (len(ids) + len(branches), vocab_size),
            np.min_scalar_type(counts.max(initial=0)),
        )
        max_counts[paths.owners, paths.values] = counts
        min_norms, min_ids = norms.tolist(), ids.tolist()
        for node, children in enumerate(branches, len(ids)):
            max_counts[children].max(axis=0, out=max_counts[node])
            min_norms.append(min(min_norms[child] for child in children))
            min_ids.append(min(min_ids[child] for child in children))
        children = Ragged.of_lengths(
            np.concatenate(branches), [0] * len(ids) + list(map(len, branches))
        )
        return cls(children, max_counts, np.array(min_norms), np.array(min_ids))

    def bounds(
        self, queries: QueryBatch, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the subtree's scores for each (query, node) pair. For a leaf it is the exact score."""
        bounds = np.empty(len(nodes), np.int64)
        sizes = queries.terms.lengths[query_idx]
        for batch in cuts(sizes, _CELLS_PER_BATCH):
            terms = queries.terms.values.take(
                concat_ranges(queries.terms.starts[query_idx[batch]], sizes[batch])
            )
            flat_idx = (
                np.repeat(nodes[batch] * self.greatest_counts.shape[1], sizes[batch])
                + terms
            )
            counts = self.greatest_counts.take(flat_idx).astype(np.int64)
            scaled_norms = np.repeat(
                queries.saturation * self.least_norms[nodes[batch]], sizes[batch]
            )
            term_scores = queries.weights.take(terms) * (
                1_000_000_000 * counts // (1_000 * counts + scaled_norms)
            )
            bounds[batch] = np.add.reduceat(
                term_scores, np.cumsum(sizes[batch]) - sizes[batch]
            )
        return bounds

    def search(self, queries: QueryBatch, top_k: TopKResults) -> int:
        """Update ``top_k`` with this tree's documents and return the number of exact scores computed.

        Each query runs a depth-first search with its own stack, visits the child with the highest bound first, and
        prunes subtrees that cannot outrank its k-th result. All queries advance in lockstep.
        """
        num_queries = len(top_k.ids)
        fan_out = self.children.lengths
        num_scored = 0
        node_stack, bound_stack = np.empty(
            (2, np.count_nonzero(fan_out), num_queries), np.int64
        )
        node_stack[0], bound_stack[0] = len(fan_out) - 1, np.iinfo(np.int64).max
        stack_sizes = np.ones(num_queries, np.int64)
        while len(query_idx := np.flatnonzero(stack_sizes)):
            stack_sizes[query_idx] -= 1
            nodes = node_stack[stack_sizes[query_idx], query_idx]
            bounds = bound_stack[stack_sizes[query_idx], query_idx]
            child_counts = fan_out[nodes] * top_k.admit(
                query_idx, bounds, self.least_ids[nodes]
            )
            query_idx = np.repeat(query_idx, child_counts)
            nodes = self.children.values[
                concat_ranges(self.children.starts[nodes], child_counts)
            ]
            bounds = self.bounds(queries, query_idx, nodes)
            is_branch = fan_out[nodes] > 0
            is_candidate = top_k.admit(query_idx, bounds, self.least_ids[nodes])
            num_scored += len(nodes) - np.count_nonzero(is_branch)
            if len(hits := np.flatnonzero(is_candidate & ~is_branch)):
                top_k.add(query_idx[hits], bounds[hits], self.least_ids[nodes[hits]])
            to_expand = np.flatnonzero(is_candidate & is_branch)
            to_expand = to_expand[np.lexsort((bounds[to_expand], query_idx[to_expand]))]
            query_idx = query_idx[to_expand]
            stack_positions = stack_sizes[query_idx] + _ranks_within_groups(query_idx)
            (
                node_stack[stack_positions, query_idx],
                bound_stack[stack_positions, query_idx],
            ) = (nodes[to_expand], bounds[to_expand])
            stack_sizes += np.bincount(query_idx, minlength=num_queries)
        return num_scored
