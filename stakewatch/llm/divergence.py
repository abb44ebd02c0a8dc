"""Audit how term usage differs between the sources of a corpus, per language.

Each task splits its texts into shards and sorts pointers to their term offsets (see ``terms``). Each run of equal
terms yields per-source occurrence and document counts, so only counts are shuffled, never the texts.
Sources are then compared by the triangular discrimination of their smoothed term frequencies, in integer arithmetic.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.llm.runtime import column, ship_package, rebatch_tables, get_parallelism
from stakewatch.llm.terms import LETTERS, Terms
from stakewatch.operators.relational import broadcast_if_small
from stakewatch.sources.folders import materialize

# Relative frequencies are in parts per billion, with additive smoothing of PSEUDO_COUNT occurrences per term.
SCALE, PSEUDO_COUNT = 1_000_000_000, 2

_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, documents long"
)


def _change_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0


def _count_shard_terms(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the term counts for one shard. The rows of each (lang, source) group must be contiguous."""
    lang, source, texts = (values.chunk(0) for values in shard.columns)
    is_group_start = np.logical_or(
        *(
            _change_mask(keys.dictionary_encode().indices.to_numpy())
            for keys in (lang, source)
        )
    )

    def build_batch(row_indices: np.ndarray, *counts) -> pa.RecordBatch:
        names = [*_GROUP_KEYS, "term", "occurrences", "documents"]
        return pa.record_batch(
            [lang.take(row_indices), source.take(row_indices), *counts], names
        )

    terms = Terms.of(texts, LETTERS)
    group_starts = np.flatnonzero(is_group_start)
    totals = np.add.reduceat(terms.per_text, group_starts), np.diff(
        group_starts, append=len(texts)
    )
    yield build_batch(group_starts, pa.nulls(len(group_starts), pa.string()), *totals)

    runs = terms.equal_runs()
    doc_indices = terms.owners.take(runs.values)
    is_new_doc = _change_mask(doc_indices)
    is_new_group = _change_mask(
        np.cumsum(is_group_start, dtype=np.int32).take(doc_indices)
    )
    is_new_doc[runs.starts[:-1]] = is_new_group[runs.starts[:-1]] = True
    if len(group_starts := np.flatnonzero(is_new_group)):
        counts = np.diff(group_starts, append=len(doc_indices)), np.add.reduceat(
            is_new_doc, group_starts, dtype=np.int64
        )
        yield build_batch(
            doc_indices[group_starts], terms.spelled(runs.values[group_starts]), *counts
        )


def count_terms(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Count ``occurrences`` and ``documents`` (document frequency) per ``lang``, ``source`` and ``term``.

    Each language and source also gets a totals row with a null term, which counts all its terms and documents.
    A term is a maximal run of ASCII letters and non-ASCII characters. Only A to Z are lowercased.

    A null text, language or source is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD.
    Texts and terms are never truncated, duplicate rows are counted each time, other columns are ignored, and
    empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    column_mapping = zip(
        [*_GROUP_KEYS, "text"], (lang_column, source_column, text_column)
    )
    input_df = docs.select(
        *(
            F.make_valid_utf8(column(original).cast("string")).alias(name)
            for name, original in column_mapping
        )
    ).fillna("")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_tables(
            batches,
            lambda batch: pc.binary_length(batch["text"]).to_numpy() + 8,
            shard_bytes,
        ):
            yield from _count_shard_terms(shard)

    # Sorting leaves few groups per shard, so each emits few rows. Aggregations across sources reuse the same shuffle.
    partial_counts = (
        input_df.sortWithinPartitions(*_GROUP_KEYS)
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("lang", "term")
    )
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "documents"))
    )


def merge_term_counts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge ``count_terms`` outputs, so that a growing corpus can be audited without rereading its old texts.

    A document present in two inputs is counted twice, empty inputs have no effect, and other columns are ignored.
    """
    key_columns = [*_GROUP_KEYS, "term"]
    count_columns = ["occurrences", "documents"]
    combined_df = reduce(
        lambda acc, df: acc.union(df),
        (df.select(*key_columns, *count_columns) for df in (first, *others)),
    )
    return combined_df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _relative_frequency(count_column: str, total_column: str) -> Column:
    """Return the smoothed, scaled frequency. Uses a decimal, as a long overflows at nine billion occurrences."""
    scaled = (F.col(count_column) + PSEUDO_COUNT).cast("decimal(20, 0)") * SCALE
    return 1 + F.call_function(
        "div",
        scaled,
        F.greatest(F.col(total_column) + PSEUDO_COUNT * F.col("terms"), F.lit(1)),
    )


def _compute_term_frequencies(counts: DataFrame, min_documents: int) -> DataFrame:
    """Return each group's vocabulary terms with their frequency in the source (``p``) and in the language (``q``).

    The row with a null term stands for any term that is absent from the group.
    """
    is_term = F.col("term").isNotNull()
    term_window = Window.partitionBy("lang", "term")
    flagged_df = counts.select(
        *_GROUP_KEYS,
        "term",
        F.when(is_term, F.col("occurrences")).otherwise(0).alias("own"),
        F.sum("occurrences").over(term_window).alias("overall"),
        (F.sum("documents").over(term_window) >= min_documents).alias("is_kept"),
        (is_term & (F.col("source") == F.min("source").over(term_window))).alias(
            "is_first"
        ),
    )
    vocabulary_df = materialize(
        flagged_df.filter(F.col("is_kept") | ~is_term).drop("is_kept")
    )
    lang_window = Window.partitionBy("lang")
    group_totals = vocabulary_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("own").alias("own_total"), F.count_if("is_first").alias("terms")
    )
    group_totals = group_totals.select(
        *_GROUP_KEYS,
        "own_total",
        F.sum("own_total").over(lang_window).alias("overall_total"),
        F.sum("terms").over(lang_window).alias("terms"),
        F.count("*").over(lang_window).alias("sources"),
    )
    frequency_columns = {
        "p": _relative_frequency("own", "own_total"),
        "q": _relative_frequency("overall", "overall_total"),
    }
    return vocabulary_df.join(
        broadcast_if_small(materialize(group_totals)), _GROUP_KEYS
    ).withColumns(frequency_columns)


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the distances within one source block, or between two.

    The first term block adds a baseline distance that assumes every term is absent from both sources. Each block
    then corrects the baseline for the terms it contains, so absent terms need no rows.
    """
    source_rows = tile.filter(pc.is_null(tile["term"])).sort_by("block")
    term_rows = tile.filter(pc.is_valid(tile["term"]))
    sources = source_rows["source"].combine_chunks()
    blocks = source_rows["block"].to_numpy()
    absent_freqs = source_rows["p"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    freqs = np.repeat(absent_freqs[:, None], len(terms.dictionary), axis=1)
    freqs[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["p"].to_numpy()
    (tile_info,) = (
        source_rows[:1].select(["low", "high", "term_block", "terms"]).to_pylist()
    )
    baseline_weight = tile_info["terms"] * (tile_info["term_block"] == 0) - len(
        terms.dictionary
    )

    is_pair = np.triu(
        np.outer(blocks == tile_info["low"], blocks == tile_info["high"]), 1
    )
    left, right = np.nonzero(is_pair)
    partial_sums = [
        _triangular_discrimination(source_freqs, freqs[pair_mask]).sum(axis=1)
        for source_freqs, pair_mask in zip(freqs, is_pair)
    ]
    distances = np.concatenate(
        partial_sums
    ) + baseline_weight * _triangular_discrimination(
        absent_freqs[left], absent_freqs[right]
    )
    columns = [
        source_rows["lang"].take(left),
        sources.take(left),
        sources.take(right),
        distances,
    ]
    return pa.table(columns, [*_GROUP_KEYS, "item", "value"])


def _compute_pairwise_distances(
    frequencies: DataFrame, tile_terms: int, tile_sources: int
) -> DataFrame:
    """Return the distance for every pair of sources in a language, in both directions.

    Tiling bounds the memory per task regardless of the size of the language.
    """
    num_term_blocks = F.greatest(F.ceil(F.col("terms") / tile_terms), F.lit(1))
    num_source_blocks = F.ceil(F.col("sources") / tile_sources)
    hashed_block = F.array(F.pmod(F.xxhash64("term"), num_term_blocks))
    target_blocks = F.when(
        F.isnull("term"), F.sequence(F.lit(0), num_term_blocks - 1)
    ).otherwise(hashed_block)
    tile_keys = ["lang", "term_block", "low", "high"]
    distances = (
        frequencies.withColumn("term_block", F.explode(target_blocks))
        .withColumn("block", F.pmod(F.xxhash64("source"), num_source_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_source_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "source", "term", "p", "terms")
        .repartition(get_parallelism(frequencies.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            _compare_tile, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )
    reversed_pair = F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")
    )
    return distances.select(
        "lang", F.inline(F.array(F.struct("source", "item"), reversed_pair)), "value"
    )


def audit_sources(
    counts: DataFrame,
    *,
    min_documents: int = 10,
    top_terms: int = 10,
    tile_terms: int = 2_048,
    tile_sources: int = 256,
) -> DataFrame:
    """Compare the sources in the output of ``count_terms``.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the terms found in at least ``min_documents`` of its documents. A term's frequency is
    its smoothed fraction of all vocabulary occurrences, in parts per billion, rounded down, plus 1. The divergence
    of two frequencies is ``(p - q)^2 / (p + q)``, rounded down.

    Where ``part`` is ``pair``, the item is another source of the same language and the value is the divergence
    summed over the vocabulary, from 0 (identical usage or an empty vocabulary) to about two billion. Where ``part``
    is ``term``, the items are the source's ``top_terms`` most overrepresented terms relative to the language. Ranks
    start at 1 per source and part, ordered by descending value and then by item in UTF-8 order. A source with no
    terms is still compared, a language with a single source produces no rows, and empty input returns no rows.
    """
    ship_package(counts.sparkSession)
    frequencies = _compute_term_frequencies(counts, min_documents)
    p = F.col("p")
    q = F.col("q")
    divergence = F.call_function("div", (p - q) * (p - q), p + q).alias("value")
    overrepresented_df = frequencies.filter(F.col("term").isNotNull() & (p > q)).select(
        *_GROUP_KEYS, F.col("term").alias("item"), divergence
    )

    def add_rank(df: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
        )
        return df.select(
            *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
        )

    pairs_df = add_rank(
        _compute_pairwise_distances(frequencies, tile_terms, tile_sources), "pair"
    )
    return pairs_df.union(
        add_rank(overrepresented_df, "term").filter(F.col("rank") <= top_terms)
    )
