"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Piece boundaries are found in one scan per batch (see ``pretokenize``). Pieces are slices of the batch
buffer, and each distinct piece is merged once per worker. Neither encoding nor decoding requires a shuffle.
"""

import base64
import heapq
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.merges import MAX_SYMBOLS, MergeTable
from stakewatch.llm.pretokenize import find_piece_starts
from stakewatch.llm.ragged import MemoCache, Ragged
from stakewatch.llm.runtime import column, model_udf, with_fields


def load_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file. Only the submitting machine reads the file."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single bytes")
    return ranks


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the resulting token IDs.

    A heap of candidate pairs over a linked list of symbols keeps this O(n log n), even for multi-megabyte pieces.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    symbol_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = symbol_ends[start]
        if middle < 0 or symbol_ends[middle] != end:
            continue
        symbol_ends[start], symbol_ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : symbol_ends[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, symbol_ends[end]))
    return [
        ranks[piece[start : symbol_ends[start]]]
        for start in range(size)
        if symbol_ends[start] >= 0
    ]


@dataclass(frozen=True)
class _Codec:
    ranks: dict[bytes, int]

    @cached_property
    def _table(self) -> MergeTable:
        """Merge table of every token pair that concatenates to another token. A token's rank is also its ID."""
        get_rank = self.ranks.get
        splits = (
            (get_rank(token[:i]), get_rank(token[i:]), rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
        )
        return MergeTable.of(
            (left, right, rank, rank)
            for left, right, rank in splits
            if left is not None and right is not None
        )

    def _merge_new(self, pieces: list[bytes]) -> list[bytes]:
        """Merge uncached pieces: short ones in a vectorized batch, the rest individually."""
        short_pieces = [
            piece if len(piece) <= MAX_SYMBOLS and piece not in self.ranks else b""
            for piece in pieces
        ]
        piece_bytes = Ragged.of_bytes(pa.array(short_pieces, pa.large_binary()))
        byte_to_id = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        merged = self._table.apply(
            Ragged(byte_to_id[piece_bytes.values], piece_bytes.starts)
        )
        return [
            ids or array("i", merge(piece, self.ranks)).tobytes()
            for piece, ids in zip(pieces, merged)
        ]

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._merge_new)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID. Unused IDs and a trailing sentinel entry map to U+FFFD."""
        tokens = ["�".encode()] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.of_bytes(texts)
        boundaries = np.append(find_piece_starts(text_bytes), len(text_bytes.values))
        pieces = Ragged(text_bytes.values, boundaries).to_binary()
        ids = self._memo.expand(
            pieces, np.searchsorted(boundaries, text_bytes.starts), np.int32
        )
        token_lengths = (
            pc.binary_length(self._tokens).to_numpy().astype(np.int32).take(ids.values)
        )
        text_starts = np.repeat(text_bytes.starts[:-1].astype(np.int32), ids.lengths)
        offsets = np.cumsum(token_lengths, dtype=np.int32) - token_lengths - text_starts
        return pa.StructArray.from_arrays(
            [ids.to_lists(), Ragged(offsets, ids.starts).to_lists()], ["ids", "offsets"]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        flat_ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        ids = Ragged.of_lengths(
            flat_ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = Ragged.of_bytes(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        return Ragged(tokens.values, tokens.starts[ids.starts]).to_binary()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts).field("ids")
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Tokenize each text in full, adding the token ``ids`` and their UTF-8 byte ``offsets``.

    The IDs match those of ``tiktoken`` without special tokens. The offsets map any span of IDs back to the
    source text. Null and empty texts produce no tokens, and invalid UTF-8 bytes are read as U+FFFD.
    Rows are processed independently, so duplicates and empty tables need no special handling. Other columns
    are preserved, but existing ``ids`` and ``offsets`` columns are overwritten.
    """
    encode_udf = model_udf(
        docs.sparkSession,
        _Codec(ranks),
        _Codec.encode,
        "struct<ids: array<int>, offsets: array<int>>",
    )
    return with_fields(
        docs, encode_udf(F.make_valid_utf8(column(text_column))), "ids", "offsets"
    )


def decode(
    df: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, overwriting any existing column with that name.

    The output is binary because a token sequence may end mid-character. A null or empty list decodes to empty
    bytes, and a null or unknown ID decodes to U+FFFD.
    """
    decode_udf = model_udf(df.sparkSession, _Codec(ranks), _Codec.decode, "binary")
    return df.withColumn("decoded", decode_udf(column(ids_column)))


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and ``decode`` would, but in a single UDF call.

    Use this, or materialize the IDs in between, instead of chaining the two. Chaining needs two Python workers and
    their memory per task, and one such job has stalled; the cause is unknown and the stall has not recurred.
    """
    round_trip_udf = model_udf(
        docs.sparkSession,
        _Codec(ranks),
        _Codec.round_trip,
        "struct<ids: array<int>, decoded: binary>",
    )
    return with_fields(
        docs, round_trip_udf(F.make_valid_utf8(column(text_column))), "ids", "decoded"
    )
