"""Pack tokenised documents into fixed-length training sequences using hierarchical best-fit bin packing.

Each group of chunks is packed independently with best-fit decreasing. Nearly full sequences are
final. The rest become the items of the next round, which uses fewer groups, as in a tree reduction.
Sequences still underfilled after a round are repacked chunk by chunk if that reduces their number.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.ragged import Ragged, concat_ranges
from stakewatch.llm.runtime import column, model_udf, ship_package
from stakewatch.llm.tokenizing import BatchTokenizer
from stakewatch.sources.folders import materialize

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
# Stop when a round reduces the number of open sequences by less than this fraction.
_MIN_PROGRESS = 0.01
# Groups in later rounds may hold up to this many times the rows of a first-round group.
_FAN_IN = 8


@dataclass(frozen=True)
class _DocumentChunker:
    tokenizer: BatchTokenizer
    capacity: int
    end_id: int

    def pieces(self, texts: pa.Array) -> pa.Array:
        tokens = self.tokenizer.encode(texts)
        ids = Ragged.of_lengths(
            np.insert(tokens.values, tokens.starts[1:], self.end_id), tokens.lengths + 1
        )
        chunk_counts = -(-ids.lengths // self.capacity)
        chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        start = chunk_index * self.capacity
        chunk_tokens = Ragged(
            ids.values,
            np.append(
                np.repeat(ids.starts[:-1], chunk_counts) + start, len(ids.values)
            ),
        )
        fields = [
            chunk_index.astype(np.int32),
            start,
            chunk_tokens.lengths,
            chunk_tokens.to_binary(),
        ]
        chunks = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
        return Ragged.of_lengths(chunks, chunk_counts).to_lists()


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4_096,
    *,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    ``tokenizer_path`` points to a ``tokenizers`` library file and is read only on the driver. Returns the id
    column, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Every chunk except a document's last has exactly ``capacity`` tokens.

    A null or empty text yields one chunk containing only ``end_id``. Null ids and duplicate rows are
    processed like any others, other columns are ignored, and an empty input gives an empty result.
    """
    chunker = _DocumentChunker(
        BatchTokenizer.from_file(tokenizer_path), capacity, end_id
    )
    chunk_udf = model_udf(
        docs.sparkSession, chunker, _DocumentChunker.pieces, _PIECES_SCHEMA
    )
    chunked_df = docs.select(
        column(id_column), chunk_udf(column(text_column)).alias("_pieces")
    )
    # Every text has at least one chunk. With plain inline, Spark would add a non-empty filter that reruns the UDF.
    return chunked_df.select(column(id_column), F.inline_outer("_pieces"))


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place items, largest first, in the bin that leaves the least free space. Return each item's bin and offset.

    A bin's id is the index of its first item. Open bins are indexed by free space, and an integer bitmask
    tracks which amounts are available, so finding the tightest fit takes a single shift.
    """
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_space, space_mask = {}, 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            bin_id, free_space = item, capacity
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_space.setdefault(free_space - size, []).append(bin_id)
        space_mask |= 1 << (free_space - size)
    return bins, offsets


def _merge_sequences(
    rows: pa.Table, length_column: str, capacity: int, full_threshold: int
) -> pa.Table:
    """Bin-pack the sequences in ``rows`` as whole items and update the placement of their chunks.

    Sequences still shorter than ``full_threshold`` are then repacked chunk by chunk if that reduces their number.
    """
    sequence_ids, first_rows, item_index = np.unique(
        rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    lengths = np.maximum(
        rows[length_column].fill_null(0).to_numpy().astype(np.int64), 0
    )
    bins, item_offsets = best_fit_decreasing(
        rows["sequence_length"].to_numpy()[first_rows], capacity
    )
    bins = bins[item_index]
    offsets = rows["offset"].to_numpy() + item_offsets[item_index]
    underfilled = np.flatnonzero(np.bincount(bins, lengths)[bins] < full_threshold)
    repacked_bins, repacked_offsets = best_fit_decreasing(
        lengths[underfilled], capacity
    )
    old_bins, (new_bins, bin_index) = np.unique(bins[underfilled]), np.unique(
        repacked_bins, return_inverse=True
    )
    if len(new_bins) < len(old_bins):
        bins[underfilled], offsets[underfilled] = old_bins[bin_index], repacked_offsets
    updates = {
        "sequence_id": sequence_ids[bins],
        "offset": offsets,
        "sequence_length": np.bincount(bins, lengths)[bins],
    }
    for name, values in updates.items():
        rows = rows.set_column(
            rows.schema.get_field_index(name), name, pa.array(values.astype(np.int64))
        )
    return rows


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 4_096,
    *,
    length_column: str = "length",
    nearly_full: float = 0.999,
    group_rows: int = 20_000,
) -> DataFrame:
    """Pack ``pieces`` into sequences, adding or replacing ``sequence_id``, ``offset`` and ``sequence_length``.

    A sequence's chunks are contiguous from offset 0 and total at most ``capacity``. Each task packs about
    ``group_rows`` items at a time, hash-partitioned across the whole input: chunks in the first round, then
    sequences totalling at most eight times as many chunks. A sequence is final once its fill ratio reaches
    ``nearly_full``, when all open sequences fit in one group, or when a round barely reduces their number.
    Other columns are carried through each shuffle, so drop wide ones first and join them back afterwards.

    Duplicate rows are placed independently. A null or negative length counts as zero, a chunk longer than
    ``capacity`` gets its own sequence, and an empty input gives an empty result.
    """
    ship_package(pieces.sparkSession)
    size = F.greatest(column(length_column).cast("long"), F.lit(0))
    initial_columns = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
        "sequence_length": size,
    }
    # Materialise immediately so that the generated ids stay stable across task retries.
    packed_df = materialize(pieces.withColumns(initial_columns))
    full_threshold = math.ceil(nearly_full * capacity)
    group_key = "_" * max(map(len, packed_df.columns)) + "group"
    is_final = F.col("sequence_length") >= full_threshold

    def merge_group(rows: pa.Table) -> pa.Table:
        return _merge_sequences(
            rows.drop_columns(group_key), length_column, capacity, full_threshold
        )

    final_dfs, prev_num_items = [], math.inf
    for level in itertools.count():
        num_rows, num_items = (
            packed_df.filter(~is_final)
            .agg(F.count("*"), F.count_if(F.col("offset") == 0))
            .first()
        )
        if not 0 < num_items <= (1 - _MIN_PROGRESS) * prev_num_items:
            break
        num_groups = math.ceil(max(num_items, num_rows / _FAN_IN) / group_rows)
        prev_num_items = num_items
        group_id = F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(num_groups))
        final_dfs.append(packed_df.filter(is_final))
        packed_df = materialize(
            packed_df.filter(~is_final)
            .withColumn(group_key, group_id)
            .groupBy(group_key)
            .applyInArrow(merge_group, packed_df.schema)
        )
        if num_groups == 1:
            break
    return reduce(DataFrame.union, final_dfs, packed_df)
