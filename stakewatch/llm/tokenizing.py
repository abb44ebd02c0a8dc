"""Encode batches of texts to token ids with a ``tokenizers`` file, avoiding the library's per-word overhead.

If the tokenizer encodes words independently, each distinct word is encoded once and cached. If it is also a
plain BPE model, its merge rules are applied to Latin-letter words with vectorized operations. Each fast path is
enabled only if it matches the library's ids on a probe input; everything else falls back to the library.
"""

import json
import os
from array import array
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stakewatch.llm.merges import MAX_SYMBOLS, MergeTable
from stakewatch.llm.ragged import MemoCache, Ragged, split_clauses

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PROBE_TEXT = " One  two,\nit's\tU.S. 3 4. é!! a#$% x?: \r\n"


@dataclass(frozen=True)
class _LetterMerges:
    """BPE lookup tables: the symbol ids of each Latin letter, each symbol's end-of-word variant, and the merge rules."""

    spellings: pa.Array
    at_word_end: np.ndarray
    table: MergeTable

    @classmethod
    def of(cls, tokenizer: Tokenizer, model: dict) -> "_LetterMerges":
        """Build the lookup tables. Raises ``KeyError`` if the model is not BPE or is missing a symbol."""
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        letter_symbols = [None] * 0x101
        end_of_word_ids = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for letter in _LATIN_LETTERS:
            text = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            pieces = (
                tokenizer.pre_tokenizer.pre_tokenize_str(text)
                if tokenizer.pre_tokenizer
                else [(text, None)]
            )
            symbols = "".join(piece for piece, _ in pieces)
            letter_symbols[ord(letter)] = array(
                "i", [vocabulary[symbol] for symbol in symbols]
            ).tobytes()
            for symbol in symbols:
                end_of_word_ids[vocabulary[symbol]] = vocabulary[symbol + suffix]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = (
            (vocabulary[a], vocabulary[b], rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        )
        return cls(
            pa.array(letter_symbols, pa.large_binary()),
            end_of_word_ids,
            MergeTable.of(rules),
        )

    def encode(self, words: list[bytes]) -> list[bytes | None]:
        """Return the token ids of each short Latin-letter word, and None for any other word."""
        chars = Ragged.of_code_points(
            pa.array(words, pa.large_binary()).view(pa.large_string())
        )
        char_symbols = self.spellings.take(np.minimum(chars.values, 0x100))
        symbols = Ragged.of_bytes(char_symbols, np.int32)
        lengths = np.diff(symbols.starts[chars.starts])
        is_supported = (
            chars.sums(char_symbols.is_null().to_numpy(zero_copy_only=False)) == 0
        ) & (lengths <= MAX_SYMBOLS)
        rows = Ragged.of_lengths(
            symbols.values[np.repeat(is_supported, lengths)], lengths * is_supported
        )
        word_ends = rows.starts[1:][rows.lengths > 0] - 1
        rows.values[word_ends] = self.at_word_end[rows.values[word_ends]]
        return [ids or None for ids in self.table.apply(rows)]


@dataclass(frozen=True)
class BatchTokenizer:
    """Encodes batches of texts without special tokens, truncation or padding."""

    definition: str
    goes_by_word: bool = False
    letter_merges: _LetterMerges | None = None

    @classmethod
    def from_file(cls, path: str) -> "BatchTokenizer":
        baseline = cls(Path(path).read_text(encoding="utf-8"))
        words = split_clauses(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if baseline._by_library([_PROBE_TEXT.encode()])[0] != b"".join(
            baseline._by_library(words)
        ):
            return replace(baseline)
        try:
            merges = _LetterMerges.of(
                baseline._tokenizer, json.loads(baseline.definition)["model"]
            )
        except KeyError:
            return replace(baseline, goes_by_word=True)
        words = [
            f"{prefix}{letter}ing{letter}".encode()
            for letter in _LATIN_LETTERS
            for prefix in ("", "The", "un")
        ]
        matches_library = merges.encode(words) == baseline._by_library(words)
        return replace(
            baseline,
            goes_by_word=True,
            letter_merges=merges if matches_library else None,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_library(self, chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        return [
            array("I", encoding.ids).tobytes()
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_new(self, chunks: list[bytes]) -> list[bytes]:
        fast_path_ids = (
            self.letter_merges.encode(chunks)
            if self.letter_merges and chunks
            else [None] * len(chunks)
        )
        fallback_ids = iter(
            self._by_library(
                [chunk for chunk, ids in zip(chunks, fast_path_ids) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._encode_new)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token ids per text. A null text is treated as empty."""
        chunks = (
            split_clauses(texts)
            if self.goes_by_word
            else (texts.fill_null(""), np.arange(len(texts) + 1))
        )
        return self._memo.expand(*chunks, "<u4")
