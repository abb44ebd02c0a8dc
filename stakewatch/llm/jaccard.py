"""Self-join of documents by the Jaccard similarity of their word shingles.

MinHash LSH banding generates candidate pairs. Each pair's signatures are then compared incrementally,
and the pair is pruned as soon as the posterior probability that it reaches the threshold falls below
a tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). The remaining pairs are verified on their
full shingle sets. A text is shuffled only to the tiles where it still has a pair to verify.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm import links
from stakewatch.llm.ragged import Ragged
from stakewatch.llm.runtime import column, cuts, model_udf, with_fields
from stakewatch.llm.shingles import SKETCH_SCHEMA, Shingler
from stakewatch.operators.relational import broadcast_if_small, skew_safe_join
from stakewatch.sources.folders import materialize

_VALUES_PER_STEP = 32
_MAX_MATRIX_CELLS = 1 << 22
_TEXT_BYTES_PER_BATCH = 2 << 20
# Minimum load a text adds to a block, however short it is. This also bounds the rows per block.
_MIN_LOAD = 512


def similarity_posterior(matches: int, compared: int, threshold: float) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, given a uniform prior.

    The posterior is a beta distribution, whose tail equals a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets``, computed as dot products of their incidence vectors."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
        order
    ]
    frequencies = np.diff(links.find_run_starts(elements[order]), append=len(elements))
    # Only elements that occur in more than one set, but not in all of them, need a column.
    needs_column = (frequencies > 1) & (frequencies < len(sets))
    columns = Ragged.of_lengths(
        set_indices[np.repeat(needs_column, frequencies)], frequencies[needs_column]
    )
    intersections = np.full(
        (len(sets), len(sets)), np.count_nonzero(frequencies == len(sets)), np.int32
    )
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for offset in range(0, len(columns.starts) - 1, chunk_size):
        starts = columns.starts[offset : offset + chunk_size + 1]
        incidence = np.zeros((len(starts) - 1, len(sets)), np.float32)
        incidence[
            np.repeat(np.arange(len(incidence)), np.diff(starts)),
            columns.values[starts[0] : starts[-1]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int32)
    return intersections


@dataclass(frozen=True)
class BayesianJoin:
    """Generates, prunes and verifies candidate document pairs within tiles."""

    shingler: Shingler
    threshold: float
    band_size: int
    tolerance: float

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of signature values compared."""
        num_hashes = self.shingler.hashes
        return {
            compared: next(
                (
                    m
                    for m in range(compared)
                    if similarity_posterior(m, compared, self.threshold)
                    >= self.tolerance
                ),
                compared,
            )
            for compared in [
                *range(_VALUES_PER_STEP, num_hashes, _VALUES_PER_STEP),
                num_hashes,
            ]
        }

    def candidates(self, tiles: pa.Table) -> Iterator[links.Pairs]:
        """Yield the pairs that survive pruning. A pair that collides in several bands is emitted only for the first."""
        signatures = Ragged.of_bytes(
            tiles["signature"].chunk(0), np.uint16
        ).values.reshape(tiles.num_rows, -1)
        band = tiles["band"].to_numpy()
        nodes = tiles["node"].to_numpy()
        weights = np.random.default_rng(0).integers(
            1 << 63, size=self.band_size, dtype=np.uint64
        )
        band_keys = np.ascontiguousarray(
            (signatures.reshape(len(band), -1, self.band_size) @ weights).T
        )
        # Give each row unique keys from its own band onward, so that only earlier bands can collide.
        band_keys = np.where(
            np.arange(len(band_keys))[:, None] < band,
            band_keys,
            np.arange(len(band), dtype=np.uint64),
        )
        for left, right in links.iter_tile_pairs(tiles):
            for earlier_keys in band_keys[: band.max()]:
                is_new_pair = earlier_keys[left] != earlier_keys[right]
                left = left[is_new_pair]
                right = right[is_new_pair]
            nodes_differ = nodes[left] != nodes[right]
            left = left[nodes_differ]
            right = right[nodes_differ]
            matches, offset = np.zeros(len(left), np.int64), 0
            for compared, min_matches in self.least_matches.items():
                values = signatures[:, offset:compared]
                matches += np.count_nonzero(values[left] == values[right], axis=1)
                is_candidate = matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
                offset = compared
            yield left, right

    def shortlist(self, tiles: pa.Table) -> pa.Table:
        """Return the rows that belong to at least one candidate pair in their tile."""
        return links.filter_paired_rows(tiles, self.candidates(tiles))

    def verified(self, tiles: pa.Table) -> Iterator[links.Pairs]:
        """Yield the candidate pairs whose exact Jaccard similarity reaches the threshold."""
        shingles = self.shingler.shingles(self.shingler.words(tiles["text"].chunk(0)))
        sets = [np.sort(row) for row in shingles.rows()]
        sets = [row[links.find_run_starts(row)] for row in sets]
        sizes = np.array([len(row) for row in sets])
        offsets = np.append(links.find_run_starts(tiles["tile"].to_numpy()), len(sets))
        cached_tile, intersections = None, None
        for left, right in self.candidates(tiles):
            tile_indices = np.searchsorted(offsets, left, "right") - 1
            overlap = np.zeros(len(left), np.int64)
            run_bounds = (
                np.append(links.find_run_starts(tile_indices), len(left)).tolist()
                if len(left)
                else []
            )
            for start, end in zip(run_bounds, run_bounds[1:]):
                tile = tile_indices[start]
                if tile != cached_tile:
                    cached_tile = tile
                    intersections = intersection_sizes(
                        sets[offsets[tile] : offsets[tile + 1]]
                    )
                overlap[start:end] = intersections[
                    left[start:end] - offsets[tile], right[start:end] - offsets[tile]
                ]
            is_similar = (
                overlap / (sizes[left] + sizes[right] - overlap) >= self.threshold
            )
            yield left[is_similar], right[is_similar]

    def found(self, tiles: pa.Table) -> pa.Table:
        """Summarize the verified links in ``tiles``, processing the text in size-bounded batches."""
        offsets = np.append(
            links.find_run_starts(tiles["tile"].to_numpy()), tiles.num_rows
        )
        tile_bytes = np.diff(Ragged.of_bytes(tiles["text"].chunk(0)).starts[offsets])
        batches = (
            tiles[offsets[span.start] : offsets[span.stop]]
            for span in cuts(tile_bytes, _TEXT_BYTES_PER_BATCH)
        )
        return pa.concat_tables(
            links.summarize_links(batch, self.verified(batch)) for batch in batches
        )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    tolerance: float = 1e-5,
    block_words: int = 1 << 19,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (number of other rows linked directly), ``class_id``
    (the minimum id in its connected component) and ``kept`` (whether that is the row's own id). Pairs below
    the threshold are never linked. With the defaults, banding and pruning together miss about one in 10,000
    pairs at exactly 0.8, and far fewer above it; a lower threshold needs smaller bands. Texts with the same
    words are always linked, and are compared only once. Buckets with more than ``block_words`` words are
    split across tasks rather than truncated.

    Texts are lowercased and tokenized on whitespace, and a text shorter than a shingle forms a single
    shingle. Rows with a null id, or a null or blank text, have no links. Duplicate rows count as copies of
    each other; different texts with the same id share their links. Long texts are compared in full, other
    columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < tolerance < 1):
        raise ValueError("threshold must be in (0, 1] and tolerance in (0, 1)")
    spark = docs.sparkSession
    num_hashes = bands * band_size
    lsh_join = BayesianJoin(
        Shingler(shingle_words, num_hashes), threshold, band_size, tolerance
    )
    texts = docs.select(
        column(id_column).cast("long").alias("id"), column(text_column).alias("text")
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    sketch_udf = model_udf(
        spark, Shingler(shingle_words, num_hashes), Shingler.sketch, SKETCH_SCHEMA
    )
    members = with_fields(
        texts,
        sketch_udf(F.when(F.col("id").isNotNull(), F.col("text"))),
        "digest",
        "words",
        "signature",
    )
    members = materialize(members.drop("text"))
    nodes = materialize(
        members.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(
                F.struct(F.col("id").alias("node"), "version", "words", "signature")
            ).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "first.*", "copies")
    )

    band_bytes = 2 * band_size
    bucket_keys = [
        F.xxhash64(F.lit(b), F.substring("signature", b * band_bytes + 1, band_bytes))
        for b in range(bands)
    ]
    entries = nodes.select(
        "node",
        "version",
        F.greatest("words", F.lit(_MIN_LOAD)).alias("load"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    collisions = skew_safe_join(
        entries, links.count_bucket_blocks(entries, block_words), ["bucket"]
    )
    # Include version in the join key: joining on id alone would cross-join the different texts that share an id.
    with_signatures = collisions.join(
        nodes.select("node", "version", "copies", "signature"), ["node", "version"]
    )
    tiles = links.replicate_to_tiles(with_signatures, "node", "version")
    candidates = links.map_tiles(tiles, lsh_join.shortlist, tiles.schema)

    with_text = candidates.join(
        texts.withColumnRenamed("id", "node"), ["node", "version"]
    )
    with_text = with_text.dropDuplicates(["node", "version", "tile"])
    link_summary = links.map_tiles(with_text, lsh_join.found, links.FOUND)
    return links.assign_components(members, nodes, link_summary).withColumnsRenamed(
        {"id": id_column, "component_id": "class_id"}
    )


def _deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``key``, chosen deterministically by a hash of its values."""
    row_struct = F.struct(*map(column, df.columns))
    return (
        df.groupBy(key)
        .agg(F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep one row with the minimum id from each ``find_similar_documents`` cluster, preserving all columns.

    Only the keys of the rows to drop are joined to ``docs``, using a broadcast join when there are few. If ids are
    not unique, a document is identified by id and text: unrelated texts with the same id are all kept, and a hash
    of the row breaks ties between similar ones. Rows with a null id or no words are always kept, and empty input
    returns no rows.
    """
    doc_id = column(id_column).cast("long")
    text = column(text_column)
    docs_with_id = docs.filter(doc_id.isNotNull())
    has_duplicate_ids = (
        not docs_with_id.select(doc_id.alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    key = (
        F.when(doc_id.isNotNull(), F.xxhash64(doc_id, text))
        if has_duplicate_ids
        else doc_id
    )
    keyed = docs_with_id.select(
        key.alias("key"), doc_id.alias("id"), text.alias("text")
    )
    linked = find_similar_documents(keyed, id_column="key", **options).filter(
        F.col("n_links") > 0
    )

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        temp_column = "_" * (max(map(len, docs.columns)) + 1)
        return docs.join(
            broadcast_if_small(keys.select(F.col("key").alias(temp_column))),
            key == F.col(temp_column),
            how,
        )

    if not has_duplicate_ids:
        return join_on_keys(
            materialize(linked.filter(~F.col("kept")).select("key")), "left_anti"
        )
    versions = keyed.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("rows")
    )
    members = materialize(
        linked.select("key", "class_id").distinct().join(versions, "key")
    )
    canonical = (
        members.groupBy("class_id")
        .agg(F.min(F.struct("id", "key", "rows")).alias("first"))
        .select("first.*")
    )
    duplicates = materialize(
        members.join(canonical.filter("rows = 1"), "key", "left_anti")
    )
    return join_on_keys(duplicates, "left_anti").union(
        _deduplicate_by_key(
            join_on_keys(canonical.filter("rows > 1"), "left_semi"), key
        )
    )
