"""Compute link counts and connected components from hash buckets without materializing a bucket's pairs.

A large bucket is split into blocks, and each pair of blocks forms a *tile* that one task compares. A
task emits one row per linked node, with its link count and the minimum reachable node. Output therefore
grows linearly with the nodes in a tile, even though a group of near-duplicates has quadratically many links.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.ragged import concat_ranges
from stakewatch.llm.runtime import cuts, ship_package, get_parallelism
from stakewatch.operators.graph import connected_components
from stakewatch.operators.relational import skew_safe_join
from stakewatch.sources.folders import materialize

# A tile compares the nodes of one block with each other, or a left block with a right one.
ALONE, LEFT, RIGHT = 0, 1, 2
FOUND = "node long, links long, root long"

_PAIRS_AT_ONCE = 1 << 18

Pairs = tuple[np.ndarray, np.ndarray]


def count_bucket_blocks(entries: DataFrame, block_load: int) -> DataFrame:
    """Return the number of ``blocks`` needed for the total ``load`` of each ``bucket`` with multiple entries."""
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("load").alias("load")
    )
    num_blocks = F.least(F.ceil(F.col("load") / block_load), F.col("members"))
    return bucket_sizes.filter(F.col("members") > 1).select(
        "bucket", num_blocks.alias("blocks")
    )


def replicate_to_tiles(entries: DataFrame, *identity: str) -> DataFrame:
    """Replicate each entry to its block's tiles, replacing ``bucket`` and ``blocks`` with ``tile`` and ``side``.

    The ``identity`` columns must uniquely identify an entry within its bucket, so that a hot id cannot skew one block.
    """
    num_blocks = F.coalesce("blocks", F.lit(1))
    entries = entries.withColumn("block", F.pmod(F.xxhash64(*identity), num_blocks))
    entries = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    block = F.col("block")
    other_block = F.col("other")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    side = (
        F.when(block == other_block, ALONE)
        .when(block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return entries.withColumns({"tile": tile, "side": side}).drop(
        "bucket", "blocks", "block", "other", "load"
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def map_tiles(
    entries: DataFrame, compare: Callable[[pa.Table], pa.Table], returns: str
) -> DataFrame:
    """Apply ``compare`` to tables of complete tiles, sorted by tile and side. Small tiles are batched together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            last_tile_start = int(find_run_starts(batch["tile"].to_numpy())[-1])
            if last_tile_start:
                yield from compare(
                    pa.Table.from_batches(
                        [*buffered, batch[:last_tile_start]]
                    ).combine_chunks()
                ).to_batches()
                buffered = []
            buffered.append(batch[last_tile_start:])
        if buffered:
            yield from compare(
                pa.Table.from_batches(buffered).combine_chunks()
            ).to_batches()

    spark = entries.sparkSession
    ship_package(spark)
    return (
        entries.repartition(get_parallelism(spark), "tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, returns)
    )


def iter_range_pairs(
    rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[Pairs]:
    """Yield each of ``rows`` paired with every index in its range ``[low, high)``, in size-bounded batches."""
    counts = high - low
    for span in cuts(counts, _PAIRS_AT_ONCE):
        yield np.repeat(rows[span], counts[span]), concat_ranges(
            low[span], counts[span]
        )


def compute_side_keys(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ascending (tile, side) key, and the key of the side it is compared against."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    base_keys = 3 * np.cumsum(np.concatenate([[0], tile[1:] != tile[:-1]]))
    return base_keys + side, base_keys + np.array([ALONE, RIGHT, LEFT])[side]


def iter_tile_pairs(tiles: pa.Table) -> Iterator[Pairs]:
    """Yield the row indices of the pairs to compare within each tile, each pair exactly once."""
    side_keys, probe_keys = compute_side_keys(tiles)
    rows = np.arange(len(side_keys))
    high = np.searchsorted(side_keys, probe_keys, "right")
    low = np.minimum(np.maximum(np.searchsorted(side_keys, probe_keys), rows + 1), high)
    return iter_range_pairs(rows, low, high)


def filter_paired_rows(tiles: pa.Table, pairs: Iterable[Pairs]) -> pa.Table:
    """Return the rows that appear in any of the ``pairs``."""
    is_paired = np.zeros(tiles.num_rows, bool)
    for left, right in pairs:
        is_paired[left] = is_paired[right] = True
    return tiles.filter(is_paired)


def summarize_links(tiles: pa.Table, links: Iterable[Pairs]) -> pa.Table:
    """Aggregate links between rows into the ``FOUND`` schema. A link to a node counts once for each of its ``copies``."""
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for left, right in links:
        counts += np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    is_linked = counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "links": counts[is_linked].astype(np.int64),
            "root": min_nodes[roots[is_linked]],
        }
    )


def assign_components(
    members: DataFrame, nodes: DataFrame, link_summary: DataFrame
) -> DataFrame:
    """Return ``id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``members``.

    Members are joined to their node on ``digest``; ``nodes`` has ``digest``, ``node`` and ``copies``. Members
    with no matching node form singleton components.
    """
    link_summary = materialize(
        link_summary.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    edges = link_summary.filter(F.col("node") != F.col("root")).select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )
    link_counts = link_summary.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(connected_components(edges), "node", "left")
    nodes = nodes.select("digest", "node", "copies").join(linked_nodes, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "node", "id")
    return skew_safe_join(
        members.select("id", "digest"), nodes, ["digest"], "left"
    ).select(
        "id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
