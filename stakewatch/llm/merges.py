"""Vectorised byte-pair encoding (BPE) merges over batches of short symbol sequences."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from stakewatch.llm.ragged import Ragged, concat_ranges

# The cost is quadratic in the row length, so callers use a fallback for longer rows.
MAX_SYMBOLS = 48

_NO_MERGE = np.iinfo(np.int64).max
_SLOT_BITS, _ID_BITS = 20, 32


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from sorted (left id, right id) pairs to (rank, merged id), each packed into an int64."""

    pairs: np.ndarray
    merges: np.ndarray
    # Index into ``pairs`` for each hash slot: 0 if the slot is empty, -1 if several pairs collide.
    places: np.ndarray

    @classmethod
    def of(cls, rules: Iterable[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left id, right id, rank, merged id) rules."""
        left, right, rank, merged = np.array(sorted(rules), np.int64).reshape(-1, 4).T
        pairs = np.append(left << _ID_BITS | right, _NO_MERGE)
        merges = np.append(rank << _ID_BITS | merged, _NO_MERGE)
        hash_index = np.zeros(1 << _SLOT_BITS, np.int32)
        hash_index[_hash_slots(pairs)] = np.arange(len(pairs))
        hash_index[np.bincount(_hash_slots(pairs), minlength=len(hash_index)) > 1] = -1
        return cls(pairs, merges, hash_index)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _ID_BITS | right
        indices = self.places.take(_hash_slots(keys))
        has_collision = indices < 0
        indices[has_collision] = np.searchsorted(self.pairs, keys[has_collision])
        return np.where(
            self.pairs.take(indices) == keys, self.merges.take(indices), _NO_MERGE
        )

    def apply(self, rows: Ragged) -> list[bytes]:
        """Merge each row's lowest-ranked adjacent pair, leftmost first, until no rule applies.

        Returns each row as packed 32-bit ids. Rows of equal length are processed as one matrix. Each step
        applies one merge per row and queues the results for the next shorter length.
        """
        lengths = rows.lengths
        pending = defaultdict(list)
        results = [b""] * len(rows.lengths)
        for length in range(lengths.max(initial=0), 0, -1):
            row_ids = np.flatnonzero(lengths == length)
            ids = (
                rows.values[concat_ranges(rows.starts[row_ids], lengths[row_ids])]
                .astype(np.int64)
                .reshape(-1, length)
            )
            merges = np.hstack(
                [
                    self._merge_of(ids[:, :-1], ids[:, 1:]),
                    np.full((len(ids), 1), _NO_MERGE),
                ]
            )
            row_ids, ids, merges = map(
                np.concatenate, zip((row_ids, ids, merges), *pending.pop(length, ()))
            )
            best_pos = merges.argmin(axis=1)
            best_merge = merges[np.arange(len(best_pos)), best_pos]
            done = best_merge == _NO_MERGE
            packed_ids = ids[done].astype("<u4").tobytes()
            row_bytes = 4 * length
            for row_id, start in zip(
                row_ids[done].tolist(), range(0, len(packed_ids), row_bytes)
            ):
                results[row_id] = packed_ids[start : start + row_bytes]
            if done.all():
                continue
            ids = ids[~done]
            merges = merges[~done]
            best_pos = best_pos[~done]
            merged = best_merge[~done] & ((1 << _ID_BITS) - 1)
            is_prefix = np.arange(length - 1) < best_pos[:, None]
            row = np.arange(len(best_pos))
            ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
            merges = np.where(is_prefix, merges[:, :-1], merges[:, 1:])
            ids[row, best_pos] = merged
            # At a row boundary these two updates write to the last column, which has no pair and is reset below.
            merges[row, best_pos - 1] = self._merge_of(ids[row, best_pos - 1], merged)
            merges[row, best_pos] = self._merge_of(
                merged, ids[row, np.minimum(best_pos + 1, length - 2)]
            )
            merges[:, -1] = _NO_MERGE
            pending[length - 1].append((row_ids[~done], ids, merges))
        return results
