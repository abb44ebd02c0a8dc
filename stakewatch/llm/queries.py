"""Queries that run each corpus operator over a full table, as functions of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text). Tokenizer files are looked
up in ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.llm import (
    bpe,
    divergence,
    embedding_dedup,
    extraction,
    jaccard,
    language,
    nearest,
    packing,
    quality,
    ranking,
    sharding,
    toxicity,
    warc,
)
from stakewatch.llm.vectors import is_finite
from stakewatch.sources import folders
from stakewatch.sources.tables import read_table

SEQUENCE_TOKENS, SHARDS = 4_096, 16
TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of every 100th embedding, with values quantised to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return nearest.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, read them back and return each page's record metadata."""
    archive_path = f"{folders.new_scratch(spark)}/archive"
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_path)
    records = warc.resolve_revisits(
        warc.read_warc(spark, archive_path).drop("payload", "url")
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each chunk of ``docs`` in the training sequences, with a checksum of its token ids."""
    chunks = packing.chunk_documents(
        docs, _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), SEQUENCE_TOKENS
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_sequences(chunks, SEQUENCE_TOKENS).drop("sequence_length")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return one row per chunk."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate edges (same label, cosine >= 0.93) and connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels. The rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with site boilerplate removed."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.train_quality_model(docs))
    return scored.select("doc_id", "score", (F.col("score") >= GOOD_FROM).alias("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate edges (Jaccard similarity >= 0.8 on five-word shingles) and cluster."""
    return jaccard.find_similar_documents(read_table(spark, data_dir, "documents"), 0.8)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = bpe.load_ranks(_get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    tokenized = bpe.round_trip(read_table(spark, data_dir, "documents"), ranks)
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of them. The rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predicted = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in random order to 16 shards of equal row counts and return each one's shard and slot."""
    written = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        f"{folders.new_scratch(spark)}/shards",
        SHARDS,
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, return pairwise term divergence between sources and each one's 10 most overrepresented terms."""
    return divergence.audit_sources(
        divergence.count_terms(read_table(spark, data_dir, "documents"))
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, as candidates for benchmark contamination."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ranking.rank_documents(
        docs, items, 10, query_id_column="item_id"
    ).withColumnRenamed("query_id", "item_id")
