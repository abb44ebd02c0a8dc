"""Ragged arrays for batches of text, and memoisation of per-word computations."""

import sys
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_BYTES = 24 << 20
MEMO_ENTRIES = 1_000_000
_SLOT_BITS = 21
_IS_SIGN = np.isin(np.arange(256), list(b".,;:!?#$%&*"))


class Ragged(NamedTuple):
    """Variable-length rows in one flat array: row ``i`` is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype=np.uint8) -> "Ragged":
        """View a string or binary array as rows of ``dtype``. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> "Ragged":
        """Decode texts into rows of code points. Invalid UTF-8 is replaced with U+FFFD."""
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array(
                [
                    text.decode(errors="replace")
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ]
            )
        utf32_bytes = cls.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, "<u4"),
            pc.utf8_length(texts).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        offsets = self.starts.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row. Its last axis must be aligned with ``self.values``."""
        totals = np.zeros((*values.shape[:-1], len(self.starts) - 1))
        non_empty = self.lengths > 0
        if non_empty.any():
            sum_dtype = None if values.dtype.kind == "f" else np.int64
            totals[..., non_empty] = np.add.reduceat(
                values, self.starts[:-1][non_empty], axis=-1, dtype=sum_dtype
            )
        return totals

    def to_binary(self) -> pa.Array:
        offsets = (self.starts * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.starts.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class _ByteStore:
    """Byte strings stored in fixed-size buffers. Row 0 is an empty sentinel for missing entries."""

    def __init__(self):
        self.data = np.empty(MEMO_BYTES, np.uint8)
        self.offsets = np.zeros(MEMO_ENTRIES + 1, np.int32)

    def put(self, row: int, strings: Ragged) -> None:
        start = self.offsets[row]
        self.data[start : start + len(strings.values)] = strings.values
        self.offsets[row : row + len(strings.starts)] = start + strings.starts

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), MEMO_ENTRIES, buffers).take(rows)


def _hash_keys(keys: Ragged) -> np.ndarray:
    """Hash each key to a slot, using its length and its first and last eight bytes."""
    padded = np.append(keys.values, np.zeros(8, np.uint8))
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).take(
        np.minimum(keys.lengths, 8)
    )
    prefix = windows[keys.starts[:-1]] & masks
    suffix = windows[np.maximum(keys.starts[1:] - 8, keys.starts[:-1])] & masks
    hashes = prefix * np.uint64(0x9E3779B97F4A7C15) + keys.lengths.astype(np.uint64)
    hashes = (hashes ^ hashes >> np.uint64(29) ^ suffix) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class MemoCache:
    """A fixed-size cache of the bytes that the batch function ``compute`` returns for each key.

    Keys are looked up by hash and then compared in full. On a collision the existing entry keeps its slot.
    A full cache evicts its newer half, since the words seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]]):
        self._compute = compute
        self._keys = _ByteStore()
        self._values = _ByteStore()
        self._rows = np.zeros(1 << _SLOT_BITS, np.int32)
        self._used = 1

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        distinct_keys = distinct_keys.cast(pa.binary())
        slots = _hash_keys(Ragged.of_bytes(distinct_keys))
        rows = self._rows.take(slots)
        is_hit = (rows > 0) & pc.equal(self._keys.take(rows), distinct_keys).to_numpy(
            zero_copy_only=False
        )
        cached = self._values.take(rows[is_hit])
        missing_keys = distinct_keys.filter(~is_hit)
        computed = pa.array(
            self._compute(missing_keys.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        is_free = rows[~is_hit] == 0
        self._remember(
            slots[~is_hit][is_free],
            missing_keys.filter(is_free),
            computed.filter(is_free),
        )
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(indices)

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        writes = [
            (self._keys, Ragged.of_bytes(keys)),
            (self._values, Ragged.of_bytes(values)),
        ]
        has_capacity = all(
            len(strings.values) <= MEMO_BYTES - store.offsets[self._used]
            for store, strings in writes
        )
        if has_capacity and self._used + len(slots) <= MEMO_ENTRIES:
            for store, strings in writes:
                store.put(self._used, strings)
            self._rows[slots] = np.arange(self._used, self._used + len(slots))
            self._used += len(slots)
        else:
            self._used = (self._used + 1) // 2
            self._rows[self._rows >= self._used] = 0

    def expand(self, keys: pa.Array, starts: np.ndarray, dtype) -> Ragged:
        """Map each key to its value, viewed as ``dtype``, and concatenate the values into rows at ``starts``."""
        encoded = keys.dictionary_encode()
        mapped = Ragged.of_bytes(
            self(encoded.dictionary).cast(pa.large_binary()).take(encoded.indices),
            dtype,
        )
        return Ragged(mapped.values, mapped.starts[starts])


def memoize_per_word(compute: Callable[[str], bytes]) -> MemoCache:
    """Wrap a per-word function in a cache. Invalid UTF-8 is replaced with U+FFFD before the call."""
    return MemoCache(
        lambda words: [compute(word.decode(errors="replace")) for word in words]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of ``texts`` and each text's start offset. Null texts are treated as empty.

    This splits only on ASCII whitespace, and leading or trailing words may be empty. Any further splitting
    is left to the per-word functions, where it is cheap because they run once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    starts = word_lists.offsets.to_numpy()
    return word_lists.flatten(), starts - starts[0]


def split_clauses(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but up to three trailing punctuation marks after a Latin letter become a separate word.

    This greatly reduces the number of distinct words.
    """
    words, starts = split_words(texts)
    word_bytes = Ragged.of_bytes(words)
    data = word_bytes.values
    lengths = word_bytes.lengths
    candidates = np.flatnonzero(lengths > 1)
    candidates = candidates[
        _IS_SIGN.take(data.take(word_bytes.starts[1:][candidates] - 1))
    ]
    word_start = word_bytes.starts[candidates]
    split_at = word_bytes.starts[candidates + 1] - 1
    for _ in range(2):
        split_at -= _IS_SIGN.take(data.take(split_at - 1)) & (split_at - 1 > word_start)
    prev_byte = data.take(split_at - 1)
    lower = data.take(split_at - 1) | 0x20
    # Accented Latin-1 letters share their UTF-8 lead byte only with the multiplication and division signs.
    is_accented = (
        (split_at - 1 > word_start)
        & (data.take(split_at - 2) == 0xC3)
        & (prev_byte != 0x97)
        & (prev_byte != 0xB7)
    )
    after_letter = ((lower >= ord("a")) & (lower <= ord("z"))) | is_accented
    offsets = np.insert(
        word_bytes.starts, candidates[after_letter] + 1, split_at[after_letter]
    )
    return Ragged(data, offsets).to_binary(), starts + np.searchsorted(
        candidates[after_letter], starts
    )


@cache
def code_points_that(test: str) -> np.ndarray:
    """Return a lookup table of Arrow's ``utf8_is_<test>`` by code point, e.g. for ``alpha`` or ``upper``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    chars = Ragged(
        utf8, np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))
    ).to_binary()
    return pc.call_function(f"utf8_is_{test}", [chars.cast(pa.string())]).to_numpy(
        zero_copy_only=False
    )
