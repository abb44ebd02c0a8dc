"""Vectorized word shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from stakewatch.llm.ragged import (
    MemoCache,
    Ragged,
    memoize_per_word,
    concat_ranges,
    split_words,
)

SKETCH_SCHEMA = "struct<digest: binary, words: long, signature: binary>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(word: str) -> bytes:
    return b"".join(
        xxhash.xxh3_64_digest(part.encode()) for part in word.lower().split()
    )


@dataclass(frozen=True)
class Shingler:
    """Splits texts on whitespace into lowercase words, and hashes shingles of ``size`` consecutive words.

    A text with fewer than ``size`` words yields one shingle of all its words. A text without words yields none.
    """

    size: int = 5
    hashes: int = 192
    seed: int = 0

    @cached_property
    def _memo(self) -> MemoCache:
        return memoize_per_word(_word_hashes)

    def words(self, texts: pa.Array) -> Ragged:
        """Return a 64-bit hash for each word."""
        return self._memo.expand(*split_words(texts), np.uint64)

    def shingles(self, words: Ragged) -> Ragged:
        """Return a 64-bit hash for each shingle, including duplicates."""
        lengths, padding = words.lengths, self.size - 1
        starts = words.starts[:-1] + padding * np.arange(len(lengths))
        padded = np.zeros(len(words.values) + padding * (len(lengths) + 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = words.values
        rolling_hashes = padded[: len(padded) - padding].copy()
        for shift in range(1, self.size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : len(rolling_hashes) + shift]
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        return Ragged.of_lengths(rolling_hashes[concat_ranges(starts, counts)], counts)

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Return each text's MinHash signature: the low 16 bits of the minimum under each of ``hashes`` permutations."""
        non_empty = shingles.lengths > 0
        signatures = np.zeros((len(non_empty), self.hashes), np.uint16)
        if non_empty.any():
            values = (shingles.values >> np.uint64(32)).astype(np.uint32)
            starts = shingles.starts[:-1][non_empty]
            factors = (
                np.random.default_rng(self.seed).integers(
                    1 << 32, size=self.hashes, dtype=np.uint32
                )
                | 1
            )
            permuted = np.empty_like(values)
            min_hashes = [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in factors
            ]
            signatures[non_empty] = np.transpose(min_hashes).astype(np.uint16)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's 128-bit ``digest`` of its words (null if it has none), word count and ``signature``."""
        words = self.words(texts)
        digests = [
            xxhash.xxh3_128_digest(row) if len(row) else None for row in words.rows()
        ]
        signatures = self.signatures(self.shingles(words))
        packed = Ragged(
            signatures.ravel(), np.arange(len(signatures) + 1) * self.hashes
        ).to_binary()
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), words.lengths, packed],
            ["digest", "words", "signature"],
        )
