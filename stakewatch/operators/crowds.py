"""Vectorized ``mapInArrow`` functions for mirrored-bet detection, each run on one partition of moves or players."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from stakewatch.functions.clock import HOUR_SECS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": ["game_name"],
    "column_encoding": {"micros": "DELTA_BINARY_PACKED"},
    "write_statistics": False,
    "store_schema": False,
}


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's integer code and the dictionary of distinct values. ``values`` must not be empty."""
    chunks = values.dictionary_encode().chunks
    return (
        np.concatenate([chunk.indices.to_numpy() for chunk in chunks], dtype=np.int64),
        chunks[-1].dictionary,
    )


def _list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _build_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def gather(
    move_columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group bets by move, yielding each shared move with its distinct ``players`` and non-busy count (``quiet``).

    Players are sorted by ``is_busy``, then ``player_id``, so the order is consistent across tasks.
    """
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    bets = pa.Table.from_batches(batches)
    encoded_keys = {name: _dictionary_encode(bets[name]) for name in move_columns}
    move_codes = 0
    for codes, values in encoded_keys.values():
        move_codes = pd.factorize(move_codes * len(values) + codes)[0]
    row_indices = np.flatnonzero(np.bincount(move_codes)[move_codes] > 1)
    if not len(row_indices):
        return
    player_codes, player_ids = _dictionary_encode(bets["player_id"].take(row_indices))
    is_busy = np.zeros(len(player_ids), bool)
    is_busy[player_codes] = bets["is_busy"].take(row_indices).to_numpy()
    sort_order = pc.sort_indices(
        pa.table({"busy": is_busy, "id": player_ids}),
        [("busy", "ascending"), ("id", "ascending")],
    )
    _, unique_indices = np.unique(
        move_codes[row_indices] * len(player_ids)
        + np.argsort(sort_order.to_numpy())[player_codes],
        return_index=True,
    )
    row_indices, player_codes = (
        row_indices[unique_indices],
        player_codes[unique_indices],
    )
    _, starts, sizes = np.unique(
        move_codes[row_indices], return_index=True, return_counts=True
    )
    groups = {
        name: values.take(codes[row_indices[starts]])
        for name, (codes, values) in encoded_keys.items()
    }
    groups["players"] = _build_list_array(player_ids.take(player_codes), sizes)
    groups["quiet"] = np.add.reduceat(~is_busy[player_codes], starts, dtype=np.int32)
    yield from pa.table(groups).filter(sizes > 1).to_batches(_ROWS_PER_BATCH)


def _rebatch_by_pair_count(
    batches: Iterable[pa.RecordBatch], meetings: int
) -> Iterator[pa.Table]:
    """Rebatch move groups into tables that each expand to roughly ``meetings`` player pairs."""
    buffered, buffered_pairs = [], 0
    for batch in filter(len, batches):
        sizes = _list_lengths(batch["players"])
        cumulative_pairs = buffered_pairs + np.cumsum(sizes * (sizes + 1) // 2)
        start = 0
        for stop in (
            np.flatnonzero(np.diff(cumulative_pairs // meetings, prepend=0)) + 1
        ):
            yield pa.Table.from_batches([*buffered, batch[start:stop]])
            buffered, start = [], stop
        buffered.append(batch[start:])
        buffered_pairs = cumulative_pairs[-1] % meetings
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def pack(meetings: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize adjacency lists into compressed Parquet payloads (``lists``) for each target partition (``task``).

    Each list holds a host followed by the ``players`` after it in its group. The hosts are the leading
    players of a group (at least one is required), and ``tasks`` gives the target partition of each.
    """
    for groups in _rebatch_by_pair_count(batches, meetings):
        players, partition_lists, micros, games = (
            groups[name].combine_chunks()
            for name in ("players", "tasks", "micros", "game_name")
        )
        sizes = _list_lengths(players)
        host_counts = _list_lengths(partition_lists)
        player_ids = players.flatten()
        partition_ids = partition_lists.flatten().to_numpy()
        group_indices = np.repeat(np.arange(len(groups)), host_counts)
        ends = np.cumsum(sizes)
        starts = _concat_ranges(ends - sizes, host_counts)
        lengths = ends[group_indices] - starts
        sort_order = np.argsort(partition_ids, kind="stable")
        for host_indices in np.split(
            sort_order, np.flatnonzero(np.diff(partition_ids[sort_order])) + 1
        ):
            adjacency_lists = _build_list_array(
                player_ids.take(
                    _concat_ranges(starts[host_indices], lengths[host_indices])
                ),
                lengths[host_indices],
            )
            payload = pa.table(
                {
                    "micros": micros.take(group_indices[host_indices]),
                    "game_name": games.take(group_indices[host_indices]),
                    "ids": adjacency_lists,
                }
            )
            sink = pa.BufferOutputStream()
            pq.write_table(payload, sink, **_PARQUET_WRITE_OPTIONS)
            yield pa.record_batch(
                {
                    "task": partition_ids[host_indices[:1]],
                    "lists": [sink.getvalue().to_pybytes()],
                }
            )


def tally(least: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the payloads from ``pack`` by host and partner, keeping pairs with ``least`` or more matches."""
    payloads = [
        pa.BufferReader(payload.as_py())
        for batch in batches
        for payload in batch["lists"]
    ]
    if not payloads:
        return
    adjacency_lists = pa.concat_tables(
        pq.ParquetFile(payload).read(use_threads=False) for payload in payloads
    )
    (player_codes, player_ids), sizes = _dictionary_encode(
        pc.list_flatten(adjacency_lists["ids"])
    ), _list_lengths(adjacency_lists["ids"])
    starts = np.cumsum(sizes) - sizes
    row_indices = np.repeat(np.arange(len(adjacency_lists)), sizes - 1)
    pair_codes = player_codes[starts][row_indices] * len(player_ids) + np.delete(
        player_codes, starts
    )
    unique_pairs, counts = np.unique(pair_codes, return_counts=True)
    frequent_indices = np.flatnonzero(
        pd.Index(unique_pairs[counts >= least]).get_indexer(pair_codes) >= 0
    )
    micros = adjacency_lists["micros"].to_numpy()[row_indices[frequent_indices]]
    game_codes = _dictionary_encode(adjacency_lists["game_name"])[0][
        row_indices[frequent_indices]
    ]
    matches = pa.table(
        {
            "pair": pair_codes[frequent_indices],
            "micros": micros,
            "hour": micros // (HOUR_SECS * 10**6),
            "game": game_codes,
        }
    )
    aggregations = {
        "mirrored_bets": ("micros", "count"),
        "hour_count": ("hour", "count_distinct"),
        "game_count": ("game", "count_distinct"),
        "first_time": ("micros", "min"),
        "last_time": ("micros", "max"),
    }
    pair_stats = matches.group_by("pair", use_threads=False).aggregate(
        list(aggregations.values())
    )
    host_codes, partner_codes = np.divmod(
        pair_stats["pair"].to_numpy(), len(player_ids)
    )
    pairs = {
        "host": player_ids.take(host_codes),
        "partner": player_ids.take(partner_codes),
    }
    pairs |= {
        name: pair_stats["_".join(aggregation)]
        for name, aggregation in aggregations.items()
    }
    yield from pa.table(pairs).to_batches(_ROWS_PER_BATCH)
