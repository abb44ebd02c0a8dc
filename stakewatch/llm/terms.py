"""Tokenize a batch of texts into terms stored as byte offsets, and sort the terms by index."""

import itertools
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakewatch.llm.ragged import Ragged, concat_ranges

_KEY_BYTES = 8
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (_KEY_BYTES - size)) for size in range(_KEY_BYTES + 1)],
    np.uint64,
)
# Terms sharing a prefix of this many bytes are compared in full, so duplicates of a huge term don't cost a pass per key.
_MAX_DEPTH = 64


def _build_translation_table(allowed_chars: str) -> bytes:
    return bytes(
        byte if byte > 0x7F or chr(byte) in allowed_chars else 0 for byte in range(256)
    ).lower()


# Byte translation tables that map delimiters to 0. Non-ASCII bytes are kept unchanged as part of a term.
LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)


class Terms(NamedTuple):
    """Term ``i`` is ``lengths[i]`` bytes of ``data`` at offset ``starts[i]``. ``per_text`` is each text's term count."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> "Terms":
        """Split full ``texts`` into maximal runs of ``alphabet`` bytes, lowercasing A-Z. A null text has no terms."""
        content = Ragged.of_bytes(texts)
        data = np.frombuffer(
            content.values.tobytes().translate(alphabet) + bytes(_KEY_BYTES), np.uint8
        )
        in_term = data != 0
        continues_term = np.zeros(len(data), bool)
        continues_term[1:] = in_term[1:] & in_term[:-1]
        continues_term[content.starts] = False
        starts = np.flatnonzero(in_term & ~continues_term)
        ends = np.flatnonzero(in_term[:-1] & ~continues_term[1:])
        return cls(
            data,
            starts,
            ends + 1 - starts,
            np.diff(np.searchsorted(starts, content.starts)),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.per_text), dtype=np.int32), self.per_text)

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the terms at ``indices`` as strings, or all terms by default."""
        if indices is None:
            content = np.frombuffer(
                self.data.tobytes().translate(None, b"\0"), np.uint8
            )
            lengths = self.lengths
        else:
            content = self.data.take(
                concat_ranges(self.starts[indices], self.lengths[indices])
            )
            lengths = self.lengths[indices]
        return Ragged.of_lengths(content, lengths).to_binary().view(pa.string())

    def _keys(self, indices: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return eight bytes of each term at offset ``depths`` as an integer sort key, zero-padded past the term's end."""
        windows = np.ndarray(
            len(self.data) - _KEY_BYTES + 1, ">u8", self.data, strides=1
        )
        key_lengths = np.minimum(self.lengths.take(indices) - depths, _KEY_BYTES)
        return windows[self.starts.take(indices) + depths] & _KEY_MASKS.take(
            key_lengths
        )

    def _finish(self, order: np.ndarray, is_first: np.ndarray) -> None:
        """Sort one partition in place by comparing full terms."""
        terms, indices = zip(
            *sorted(
                zip(self.spelled(order).view(pa.binary()).to_pylist(), order.tolist())
            )
        )
        order[:], is_first[1:] = indices, [
            previous != current for previous, current in itertools.pairwise(terms)
        ]

    def equal_runs(self) -> Ragged:
        """Return the term indices, stably sorted in byte order and grouped into one row per distinct term.

        Uses multikey quicksort (Bentley and Sedgewick, 1997), treating eight bytes as one character. Each partition
        is split three ways around a pivot, and only the equal part advances to the next character. Each pass splits
        all unsorted partitions at once. They are stored back to back in arbitrary order, and ``offsets`` holds the
        position of each in the output.
        """
        count = len(self.starts)
        rng = np.random.default_rng(0)
        order = np.empty(count, np.int32)
        is_first = np.zeros(count, bool)
        indices = np.arange(count, dtype=np.int32)
        keys, (offsets, sizes, depths) = self._keys(indices, 0), np.array(
            [[0], [count], [0]]
        )
        while len(indices):
            boundaries = np.concatenate([[0], np.cumsum(sizes)])
            a, b, c = keys.take(
                boundaries[:-1] + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
            )
            pivots = np.clip(c, np.minimum(a, b), np.maximum(a, b))
            pivot_per_key = np.repeat(pivots, sizes)
            less, equal, greater = (
                np.flatnonzero(op(keys, pivot_per_key))
                for op in (np.less, np.equal, np.greater)
            )
            num_less, num_equal = (
                np.diff(np.searchsorted(part, boundaries)) for part in (less, equal)
            )
            equal_starts = offsets + num_less
            order[concat_ranges(equal_starts, num_equal)], is_first[equal_starts] = (
                indices.take(equal),
                True,
            )

            unresolved = (num_equal > 1) & (pivots & np.uint64(0xFF) != 0)
            at_max_depth = unresolved & (depths + _KEY_BYTES >= _MAX_DEPTH)
            for start, size in zip(equal_starts[at_max_depth], num_equal[at_max_depth]):
                self._finish(
                    order[start : start + size], is_first[start : start + size]
                )
            advancing = np.flatnonzero(unresolved & ~at_max_depth)
            next_indices = order.take(
                concat_ranges(equal_starts[advancing], num_equal[advancing])
            )
            unequal = np.concatenate([less, greater])
            next_keys = self._keys(
                next_indices,
                np.repeat(depths[advancing] + _KEY_BYTES, num_equal[advancing]),
            )
            indices, keys = np.append(indices.take(unequal), next_indices), np.append(
                keys.take(unequal), next_keys
            )
            sizes = np.concatenate(
                [num_less, sizes - num_less - num_equal, num_equal[advancing]]
            )
            non_empty = np.flatnonzero(sizes)
            offsets = np.concatenate(
                [offsets, equal_starts + num_equal, equal_starts[advancing]]
            ).take(non_empty)
            sizes = sizes.take(non_empty)
            depths = np.concatenate(
                [depths, depths, depths[advancing] + _KEY_BYTES]
            ).take(non_empty)
        return Ragged(order, np.append(np.flatnonzero(is_first), count))
