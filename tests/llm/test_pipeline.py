"""End-to-end tests for the corpus pipeline. All toxic and low-quality texts are synthetic."""

import random

import corpus_pipeline
from stakewatch.sources.folders import materialize
from stakewatch.sources.tables import read_table, table_path
from tests.llm.texts import prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id string"


def write_tables(spark, data_dir, texts, labels=()):
    rows = [(doc_id, text, None, "web", None, "own", "own") for doc_id, text in texts]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        table_path(data_dir, "labels")
    )
    return data_dir


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(23)
    clean = [
        (doc_id, prose(rng, 30_000 if doc_id == 3 else 150)) for doc_id in range(60)
    ]
    toxic = [(100, prose(rng, 80) + " You stupid 1diot.")]
    low_quality = [
        (200, "BUY!! NOW!! " * 40),
        (201, "spam " * 90),
        (202, None),
        (203, ""),
    ]
    duplicates = [(300, clean[0][1]), (301, clean[1][1] + " More."), clean[2]]
    data_dir = write_tables(
        spark,
        str(tmp_path),
        [*clean, *toxic, *low_quality, *duplicates, (None, prose(rng, 90))],
    )

    docs = source_df = read_table(spark, data_dir, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        (clean + low_quality + duplicates, clean + duplicates, clean),
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.schema == source_df.schema
        assert docs.exceptAll(source_df).isEmpty()
        assert sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        ) == [-1, *sorted(i for i, _ in expected)]
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        None,
        *range(60),
    }


def test_learns_new_toxic_term_from_labels_and_cleans_up_intermediate_data(
    spark, tmp_path, scratch_left
):
    rng = random.Random(24)
    texts = [
        (doc_id, prose(rng, 100) + " A zorgax." * (doc_id % 6 == 0))
        for doc_id in range(300)
    ]
    data_dir = write_tables(
        spark,
        str(tmp_path),
        texts,
        [(doc_id, 1, int(doc_id % 6 == 0)) for doc_id in range(200)],
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        n for n in range(300) if n % 6
    }
    assert scratch_left() == 1


def test_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, str(tmp_path), []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
