"""Prepare raw documents for training: filter toxic and low-quality text, remove near-duplicates, then pack sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except
the last returns a subset of ``docs`` with the rows unmodified. All stages handle empty tables, duplicate rows,
extra columns and texts of any length.
"""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.llm import jaccard, quality, queries, toxicity
from stakewatch.sources.folders import apply_materialized_steps
from stakewatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7, using a lexicon learned from ``labels``. Keep null and empty texts."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, lexicon, queries.TOXIC_FROM)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score >= 0.5 on a weakly supervised quality model. Drop documents with no words."""
    return quality.drop_low_quality(
        docs, quality.train_quality_model(docs), queries.GOOD_FROM
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the lowest ``doc_id``, per cluster of texts with similarity >= 0.8. Keep rows with no ID or no words."""
    return jaccard.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, one row per document segment. A null text yields only its end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is materialized as Parquet and deleted once it has been consumed."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return apply_materialized_steps(read_table(spark, sf_dir, "documents"), steps)
