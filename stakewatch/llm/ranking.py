"""Exact top-k BM25 search in integer arithmetic, for a set of queries against an unindexed corpus.

One pass reduces each document to a sparse vector of query terms. Spark aggregates corpus statistics from these
vectors, and each task then searches its own partition as FP-trees (see ``fptree``). A 1/16 sample of the documents
is searched first, and its k-th best hit per query is the initial pruning threshold for all other tasks. Texts and
vectors are never shuffled: only per-term counts and the few hits that beat a threshold, however many tasks run.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.llm.fptree import DocumentTree, TopKResults, QueryBatch
from stakewatch.llm.ragged import Ragged
from stakewatch.llm.runtime import column, cuts, model_udf, rebatch_tables, with_fields
from stakewatch.llm.terms import LETTERS_AND_DIGITS, Terms
from stakewatch.sources.folders import materialize

# Target number of terms per block of queries sharing trees, and the minimum each query counts towards it.
_BLOCK_TERMS, _MIN_QUERY_TERMS = 8_192, 32
# Maximum documents per tree, and maximum cells per tree (documents times the block's distinct terms).
_TREE_DOCUMENTS, _TREE_CELLS = 4_096, 1 << 24
_POSTINGS_AT_ONCE = 1 << 22
# Sample one in _SCOUT_SHARE documents, unless the sample would be too small to give useful thresholds.
_SCOUT_SHARE, _MIN_SCOUTS = 16, 2_048
_VECTOR = "struct<length: long, terms: array<int>, counts: array<int>>"
_HITS = "query_id long, doc_id long, score long"


def _extract_term_lists(alphabet: bytes, texts: pa.Array) -> pa.Array:
    terms = Terms.of(texts, alphabet)
    return Ragged.of_lengths(terms.spelled(), terms.per_text).to_lists()


def _compute_term_vectors(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's total term count and its sparse term frequency vector over ``vocabulary``."""
    terms = Terms.of(texts, LETTERS_AND_DIGITS)
    term_ids = pc.index_in(terms.spelled(), vocabulary).fill_null(-1).to_numpy()
    keys = (terms.owners.astype(np.int64) * len(vocabulary) + term_ids)[term_ids >= 0]
    keys, counts = np.unique(keys, return_counts=True)
    row_indices, term_ids = np.divmod(keys, len(vocabulary))
    sizes = np.bincount(row_indices, minlength=len(texts))
    lists = [
        Ragged.of_lengths(values.astype(np.int32), sizes).to_lists()
        for values in (term_ids, counts)
    ]
    return pa.StructArray.from_arrays(
        [terms.per_text, *lists], ["length", "terms", "counts"]
    )


@dataclass(frozen=True)
class _Block:
    """A block of queries searched against the same trees. Their term ids are indices into ``vocabulary``."""

    ids: np.ndarray
    vocabulary: np.ndarray
    queries: QueryBatch

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        terms: Ragged,
        holders: np.ndarray,
        num_docs: int,
        k1_tenths: int,
    ) -> "_Block":
        term_ids, inverse = np.unique(terms.values, return_inverse=True)
        order = np.argsort(-holders[term_ids], kind="stable")
        idf_ratios = [
            (2 * num_docs + 2) / (2 * doc_freq + 1)
            for doc_freq in holders[term_ids[order]].tolist()
        ]
        weights = np.array(
            [math.floor(1_000 * math.log(ratio)) for ratio in idf_ratios]
        )
        return cls(
            ids,
            term_ids[order],
            QueryBatch(
                Ragged(np.argsort(order)[inverse], terms.starts), weights, k1_tenths
            ),
        )

    def leaders(self, k: int, thresholds: pa.Table | None) -> TopKResults:
        top_k = TopKResults(len(self.ids), k)
        if thresholds:
            query_ids, scores, doc_ids = (
                thresholds[name].to_numpy() for name in ("query_id", "score", "doc_id")
            )
            _, query_indices, rows = np.intersect1d(
                self.ids, query_ids, assume_unique=True, return_indices=True
            )
            top_k.start_from(query_indices, scores[rows], doc_ids[rows])
        return top_k

    def trees(self, vectors: pa.Table) -> Iterator[DocumentTree]:
        vocab_size = len(self.vocabulary)
        for batch in vectors.to_batches(max(1, _TREE_CELLS // vocab_size)):
            term_ids = (
                pc.index_in(batch["terms"].flatten(), pa.array(self.vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
            matches = np.flatnonzero(term_ids >= 0)
            matches = matches[
                np.argsort(row_indices[matches] * vocab_size + term_ids[matches])
            ]
            matched_rows, sizes = np.unique(row_indices[matches], return_counts=True)
            if len(matched_rows):
                ids, norms = (
                    batch[name].to_numpy()[matched_rows] for name in ("id", "norm")
                )
                counts = batch["counts"].flatten().to_numpy()[matches]
                yield DocumentTree.of(
                    ids,
                    norms,
                    Ragged.of_lengths(term_ids[matches], sizes),
                    counts,
                    vocab_size,
                )


def _search_partition(
    blocks: list[_Block],
    k: int,
    thresholds: pa.Table | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search one partition. Top-k results carry over between trees, so later trees are pruned from the root."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return np.maximum(
            pc.list_value_length(batch["terms"]).to_numpy(),
            _POSTINGS_AT_ONCE // _TREE_DOCUMENTS,
        )

    searches = [(block, block.leaders(k, thresholds)) for block in blocks]
    for vectors in rebatch_tables(batches, get_row_sizes, _POSTINGS_AT_ONCE):
        for block, top_k in searches:
            for tree in block.trees(vectors):
                tree.search(block.queries, top_k)
    for block, top_k in searches:
        hit_indices = top_k.taken
        hits = [
            block.ids[hit_indices[0]],
            top_k.ids[hit_indices],
            top_k.scores[hit_indices],
        ]
        yield pa.record_batch(hits, ["query_id", "doc_id", "score"])


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def _contenders(
    vectors: DataFrame, num_docs: int, blocks: Broadcast, k: int
) -> DataFrame:
    """Return a superset of each query's top ``k`` hits in ``vectors``, which has about ``num_docs`` rows.

    Each document is searched once. Sampling is recursive, and a query with fewer than ``k`` hits in the sample
    has no threshold. The thresholds, one row per query in this pass, are collected and broadcast.
    """
    spark = vectors.sparkSession

    def search_subset(subset: DataFrame, thresholds: pa.Table | None) -> DataFrame:
        thresholds_bc = spark.sparkContext.broadcast(thresholds)
        return subset.mapInArrow(
            lambda batches: _search_partition(
                blocks.value, k, thresholds_bc.value, batches
            ),
            _HITS,
        )

    if num_docs < _SCOUT_SHARE * _MIN_SCOUTS:
        return search_subset(vectors, None)
    is_sampled = F.pmod(F.xxhash64(F.lit(num_docs), "id"), F.lit(_SCOUT_SHARE)) == 0
    sample = materialize(vectors.filter(is_sampled))
    sample_hits = materialize(_contenders(sample, num_docs // _SCOUT_SHARE, blocks, k))
    thresholds = (
        _ranked(sample_hits, k).filter(F.col("rank") == k).toArrow().combine_chunks()
    )
    kth = F.broadcast(spark.createDataFrame(thresholds))
    is_below_kth = (sample_hits.score < kth.score) | (
        (sample_hits.score == kth.score) & (sample_hits.doc_id > kth.doc_id)
    )
    sample_top_k = sample_hits.join(
        kth, (sample_hits.query_id == kth.query_id) & is_below_kth, "left_anti"
    )
    return sample_top_k.union(search_subset(vectors.filter(~is_sampled), thresholds))


def _search(
    texts: DataFrame, query_terms: pa.Table, k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    """Scan ``texts`` once and return top-k candidates for the (``id``, ``term``) pairs in ``query_terms``."""
    spark = texts.sparkSession
    query_terms = query_terms.sort_by("id")
    encoded = query_terms["term"].combine_chunks().dictionary_encode()
    vectorize = model_udf(spark, encoded.dictionary, _compute_term_vectors, _VECTOR)
    vectors = materialize(
        with_fields(texts, vectorize("text"), "length", "terms", "counts").drop("text")
    )
    num_docs, total_length = vectors.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    doc_freq_table = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()

    ids, sizes = np.unique(query_terms["id"].to_numpy(), return_counts=True)
    terms = Ragged.of_lengths(encoded.indices.to_numpy(), sizes).rows()
    blocks = spark.sparkContext.broadcast(
        [
            _Block.of(
                ids[span],
                Ragged.of_lengths(np.hstack(terms[span]), sizes[span]),
                doc_freqs,
                num_docs,
                k1_tenths,
            )
            for span in cuts(np.maximum(sizes, _MIN_QUERY_TERMS), _BLOCK_TERMS)
        ]
    )
    # Use a decimal, since a long document's length times the document count can overflow a long.
    scaled_length = F.col("length").cast("decimal(12, 0)") * (b_percent * num_docs)
    norm = (
        100
        - b_percent
        + F.call_function("div", scaled_length, F.lit(total_length or 1))
    )
    candidates = vectors.filter(F.size("terms") > 0).select(
        "id", norm.alias("norm"), "terms", "counts"
    )
    return _contenders(candidates, num_docs, blocks, k)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "query_id",
    query_text_column: str = "text",
    k1_tenths: int = 8,
    b_percent: int = 90,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    The score is BM25 over the query's distinct terms, scaled by 1e9 and without the constant factor k1 + 1. Each
    step rounds down, so it is the same on any machine. Only positive scores are returned, and ties are broken by
    the smaller id. A term is a maximal run of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.

    Query terms are measured and broadcast in batches of about ``pass_bytes``, with one corpus pass per batch.

    Rows with a null id are ignored, and a null or empty text has no terms. Texts are never truncated.
    ``docs`` is not deduplicated, while rows of ``queries`` with the same id are merged into one query.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or k1_tenths < 1 or not 0 <= b_percent < 100:
        raise ValueError("k and k1_tenths must be positive, and b_percent from 0 to 99")
    spark = docs.sparkSession

    def select_texts(df: DataFrame, id_name: str, text_name: str) -> DataFrame:
        columns = column(id_name).cast("long").alias("id"), F.make_valid_utf8(
            column(text_name)
        ).alias("text")
        return df.select(*columns).dropna(subset="id")

    tokenize = model_udf(
        spark, LETTERS_AND_DIGITS, _extract_term_lists, "array<string>"
    )
    exploded = select_texts(queries, query_id_column, query_text_column).select(
        "id", F.explode(tokenize("text")).alias("term")
    )
    query_terms = materialize(exploded.distinct())
    num_passes = math.ceil(
        (query_terms.agg(F.sum(F.octet_length("term") + 12)).first()[0] or 0)
        / pass_bytes
    )
    batches = (
        query_terms.filter(F.pmod(F.xxhash64("id"), F.lit(num_passes)) == i).toArrow()
        for i in range(num_passes)
    )
    hits = [
        _search(
            select_texts(docs, id_column, text_column), batch, k, k1_tenths, b_percent
        )
        for batch in batches
        if batch
    ]
    return _ranked(
        reduce(DataFrame.union, hits) if hits else spark.createDataFrame([], _HITS), k
    )
