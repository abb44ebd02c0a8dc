"""Exact top-k search with coarse-to-fine pruning on segment statistics (see ``segments``).

A bounded sample of the candidates provides the region centroids and a score lower bound (``floor``) for each
query. Candidates are ordered by region and split into blocks, and a query is routed only to blocks containing a
region that can reach its lower bound. The sample affects how much is pruned, never the result.

Pruning is effective on smooth or clustered vectors. On isotropic noise almost nothing is pruned, so every query
is compared with every block, and the search costs as much as a full matrix multiplication.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stakewatch.llm.ragged import Ragged, concat_ranges
from stakewatch.llm.runtime import (
    column,
    model_udf,
    sample_predicate,
    ship_package,
    get_parallelism,
    with_fields,
)
from stakewatch.llm.segments import (
    Block,
    Regions,
    TopKSearch,
    group_by_region,
    fit_centres,
    nearest_centres,
)
from stakewatch.llm.vectors import is_finite
from stakewatch.sources.folders import materialize

METRICS = ("inner_product", "squared_distance")

_MAX_REGIONS, _SAMPLED_PER_REGION = 1_024, 8
# Fraction of the candidates to sample, kept small so that searching it is cheap, and the minimum sample size.
_SAMPLE_SHARE, _MIN_SAMPLE = 1 / 8, 1_024
_LOCATION_SCHEMA = "struct<region: long, gap: double, norm: double>"


def create_pruning_accumulator(spark: SparkSession) -> Accumulator:
    """Create a ``top_k`` accumulator that counts the pairs left after pruning by block, region and segment length."""
    return spark.sparkContext.accumulator(Counter(), AddingAccumulatorParam(Counter()))


def _assign_regions(
    model: tuple[TopKSearch, np.ndarray], vectors: pa.Array
) -> pa.Array:
    search, centroids = model
    block = search.block(vectors)
    fields = [*nearest_centres(block.levels[-1], centroids), block.norms]
    return pa.StructArray.from_arrays(fields, ["region", "gap", "norm"])


@dataclass(frozen=True)
class _BlockLayout:
    """Candidate layout in which region ``r`` begins at row ``starts[r]`` and each block spans ``block_rows`` rows."""

    search: TopKSearch
    sample: tuple[list[Block], Regions]
    regions: Regions
    starts: np.ndarray
    block_rows: int

    def route(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Append each query's score lower bound (``floor``) and the ``blocks`` it must search."""
        queries = self.search.block(batch["vector"], batch["id"].to_numpy())
        lower_bounds = np.full(len(batch), -np.inf)
        self.search.best(queries, lower_bounds, *self.sample, Counter())
        rows, regions = np.nonzero(
            self.search.reachable(queries, lower_bounds, self.regions)
        )
        first = self.starts[regions] // self.block_rows
        last = (self.starts[regions + 1] - 1) // self.block_rows
        rows = np.repeat(rows, last + 1 - first)
        blocks = concat_ranges(first, last + 1 - first)
        is_distinct = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(blocks, prepend=-1) != 0
        )
        target_blocks = Ragged.of_lengths(
            blocks[is_distinct], np.bincount(rows[is_distinct], minlength=len(batch))
        )
        return batch.append_column("floor", pa.array(lower_bounds)).append_column(
            "blocks", target_blocks.to_lists()
        )

    def cell(self, rows: pa.Table, tally: Accumulator) -> pa.Table:
        """Return the top-k hits for a group of queries within one candidate block."""
        query_rows = rows.filter(pc.is_valid(rows["floor"]))
        candidate_rows = rows.filter(pc.is_null(rows["floor"]))
        hits = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, self.search.dtype),
        ]
        if query_rows.num_rows and candidate_rows.num_rows:
            queries, candidates = (
                self.search.block(table["vector"], table["id"].to_numpy())
                for table in (query_rows, candidate_rows)
            )
            counts = Counter(blocks=query_rows.num_rows * candidate_rows.num_rows)
            lower_bounds = query_rows["floor"].to_numpy().copy()
            best = self.search.best(
                queries,
                lower_bounds,
                *group_by_region(candidates, self.regions.centres),
                counts,
            )
            hits = [queries.ids[best.rows], best.ids, best.gains]
            tally.add(counts)
        return pa.table(hits, ["query_id", "vec_id", "gain"])


def _partition_candidates(
    candidates_df: DataFrame, sample: Block, search: TopKSearch, block_rows: int
) -> tuple[DataFrame, _BlockLayout]:
    """Assign each candidate to a ``block``, and return the result with the layout used to route queries."""
    centroids = fit_centres(
        sample.levels[-1],
        min(_MAX_REGIONS, math.ceil(len(sample.ids) / _SAMPLED_PER_REGION)),
    )
    region_udf = model_udf(
        candidates_df.sparkSession,
        (search, centroids),
        _assign_regions,
        _LOCATION_SCHEMA,
    )
    assigned_df = materialize(
        with_fields(candidates_df, region_udf("vector"), "region", "gap", "norm")
    )
    region_stats = (
        assigned_df.groupBy("region")
        .agg(F.count("*"), F.max("gap"), F.max("norm"))
        .collect()
    )
    region_ids, sizes, radii, norms = map(np.array, zip(*sorted(region_stats)))
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def lookup_by_region(values: np.ndarray) -> Column:
        return F.lit(np.bincount(region_ids, values).astype(np.int64))[F.col("region")]

    position = lookup_by_region(starts[:-1]) + F.pmod(
        F.xxhash64("id"), lookup_by_region(sizes)
    )
    blocks_df = assigned_df.select(
        "id",
        "vector",
        F.call_function("div", position, F.lit(block_rows)).alias("block"),
    )
    regions = Regions(centroids[region_ids], radii, norms)
    # The sample has only a few rows per region, so search it as a single region.
    return blocks_df, _BlockLayout(
        search, group_by_region(sample, centroids[:1]), regions, starts, block_rows
    )


def _build_search_partitions(
    routed_df: DataFrame, blocks_df: DataFrame, block_rows: int
) -> DataFrame:
    """Union queries and candidates, keyed by ``block`` and the salt ``part``. Hot blocks are replicated per salt."""
    queries_df = routed_df.withColumn("block", F.explode("blocks"))
    salt_counts_df = materialize(
        queries_df.groupBy("block").agg(
            F.ceil(F.count("*") / block_rows).alias("parts")
        )
    )
    queries_df = queries_df.join(salt_counts_df, "block").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts"))
    )
    candidates_df = blocks_df.join(salt_counts_df, "block").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        queries_df.drop("blocks")
        .unionByName(candidates_df, allowMissingColumns=True)
        .drop("parts")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    metric: str = "inner_product",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    segment_lengths: tuple[int, ...] = (16, 4),
    block_values: int = 1 << 20,
    sample_values: int = 1 << 20,
    tally: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Candidates are ranked by highest ``"inner_product"`` or lowest ``"squared_distance"``, with ties broken by
    the smaller id. A candidate with the same id as the query is excluded. Scores are exact longs if both inputs
    hold integers, and doubles otherwise. The job fails if a score that belongs in the result overflows its type.

    Each search group holds about ``block_values`` candidate components and at most as many query components, and
    emits ``k`` rows per query, so duplicate vectors do not cause skew. Only the sample, capped at ``sample_values``
    components, is broadcast. Pass a ``create_pruning_accumulator`` result as ``tally`` to collect pruning metrics.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by
    id, keeping the maximum vector. Shorter vectors are zero-padded, other columns are ignored, and the result is
    empty if either input is empty.
    """
    if metric not in METRICS or k < 1 or not segment_lengths:
        raise ValueError(
            f"k must be positive, metric one of {METRICS}, and there must be a segment length"
        )
    spark = candidates.sparkSession
    ship_package(spark)
    element_types = [
        df.select(column(vector_column)).schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    sql_type, max_score = (
        ("long", 2**63 - 1) if is_integral else ("double", float("inf"))
    )

    def prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
        vector = column(vector_column).cast(f"array<{sql_type}>")
        vectors_df = df.select(
            column(id_column).cast("long").alias("id"), vector.alias("vector")
        )
        vectors_df = vectors_df.filter(
            F.col("id").isNotNull() & is_finite(F.col("vector"))
        )
        vectors_df = materialize(
            vectors_df.groupBy("id").agg(F.max("vector").alias("vector"))
        )
        num_rows, max_width = vectors_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        return vectors_df, num_rows, max_width or 1

    (queries_df, _, query_width), (candidates_df, num_candidates, candidate_width) = (
        map(prepare_vectors, (queries, candidates))
    )
    if not num_candidates:
        return spark.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {sql_type}"
        )
    alignment = math.lcm(*segment_lengths)
    width = math.ceil(max(query_width, candidate_width) / alignment) * alignment
    search = TopKSearch(
        k,
        metric == "squared_distance",
        tuple(segment_lengths),
        width,
        np.int64 if is_integral else np.float64,
    )
    sample_rows = min(
        math.ceil(sample_values / width),
        max(int(_SAMPLE_SHARE * num_candidates), _MIN_SAMPLE),
    )
    sampled_df = candidates_df.filter(
        sample_predicate(F.col("id"), num_candidates, 2 * sample_rows + 100)
    ).orderBy(F.hash("id"), "id")
    sample = sampled_df.limit(sample_rows).toArrow()
    block_rows = math.ceil(block_values / width)
    blocks_df, layout = _partition_candidates(
        candidates_df,
        search.block(sample["vector"], sample["id"].to_numpy()),
        search,
        block_rows,
    )

    layout_bc, tally = spark.sparkContext.broadcast(
        layout
    ), tally or create_pruning_accumulator(spark)
    # A query may be routed to every block, so use smaller routing batches as the number of blocks grows.
    batch_size = max(
        1, block_values // (math.ceil(num_candidates / block_rows) + len(layout.starts))
    )
    routed_df = queries_df.repartition(get_parallelism(spark), "id").mapInArrow(
        lambda batches: (
            layout_bc.value.route(batch[i : i + batch_size])
            for batch in batches
            for i in range(0, len(batch), batch_size)
        ),
        f"id long, vector array<{sql_type}>, floor double, blocks array<long>",
    )
    hits_df = (
        _build_search_partitions(materialize(routed_df), blocks_df, block_rows)
        .repartition(get_parallelism(spark), "block", "part")
        .groupBy("block", "part")
        .applyInArrow(
            lambda rows: layout_bc.value.cell(rows, tally),
            f"query_id long, vec_id long, gain {sql_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("gain"), "vec_id")
    )
    score = (
        F.greatest(-F.col("gain"), F.lit(0)) if search.by_distance else F.col("gain")
    )
    checked_score = F.when(F.abs("gain") < max_score, score).otherwise(
        F.raise_error(f"a score does not fit a {sql_type}")
    )
    top_k_df = hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k_df.select("query_id", "rank", "vec_id", checked_score.alias("score"))
