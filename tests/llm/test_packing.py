import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stakewatch.llm import packing, queries
from stakewatch.sources.tables import read_table
from tests.llm.texts import documents, prose


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in map(sorted, sequences.values()):
        ends = np.cumsum([length for _, length in chunks]).tolist()
        assert [offset for offset, _ in chunks] == [0, *ends[:-1]]
        assert ends[-1] <= capacity
    return len(sequences)


def expected_chunks(tokenizer_path, texts, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted(chunks)


def test_best_fit_selects_tightest_bin():
    bins, offsets = packing.best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [9, 0, 0, 5, 7])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, tokenizer_dir, name):
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        prose(random.Random(7), 30_000),
        "x" * 5_000,
        "same",
        "same",
    ]
    texts += [
        "It's é İ ΟΔΟΣ. x\x1cy \x01 a\x01b <|endoftext|>, 3.14, it's. !. 's, 日本語。 🙂, ́a"
    ]
    alphabet = "abtheingÉéßµªÿ×÷.,!#$'<1 \u0301"
    texts += [
        "".join(random.Random(24).choices(alphabet, k=50_000)),
        "a" * 47 + " " + "é" * 25 + " " + "b" * 49,
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS ids", "2 AS piece")
    chunks_df = packing.chunk_documents(docs, f"{tokenizer_dir}/{name}", 64)
    assert sorted(map(tuple, chunks_df.collect())) == expected_chunks(
        f"{tokenizer_dir}/{name}", enumerate(texts), 64
    )


def test_small_groups_are_merged_hierarchically(spark):
    rng = random.Random(8)
    lengths = [min(512, 1 + int(rng.expovariate(1 / 60))) for _ in range(3_000)]
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths)), "piece long, length long"
    )
    rows = packing.pack_sequences(
        chunks_df, 512, group_rows=25, nearly_full=0.98
    ).collect()
    assert sorted((row.piece, row.length) for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 512) <= 1.03 * sum(lengths) / 512


def test_packing_terminates_when_no_chunks_fit_together(spark):
    assert (
        count_sequences(
            packing.pack_sequences(
                spark.range(200).selectExpr("6 AS length"), 10, group_rows=20
            ).collect(),
            10,
        )
        == 200
    )


def test_edge_cases(spark):
    chunks_df = spark.createDataFrame(
        [(None, 5), (None, 5), (1, None), (2, 11)], "doc_id long, length long"
    )
    chunks_df = chunks_df.selectExpr("*", "'x' AS offset", "'y' AS group")
    rows = packing.pack_sequences(chunks_df, 10).collect()
    assert sorted(row.sequence_length for row in rows) == [10, 10, 10, 11]
    assert {row.group for row in rows} == {"y"}
    assert packing.pack_sequences(chunks_df.limit(0), 10).isEmpty()


def test_packed_sequences_on_sample_data(spark, sample_dir, tokenizer_dir):
    texts = (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = expected_chunks(f"{tokenizer_dir}/word_bpe_49k.json", texts, 4_096)
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(tuple(row[:5]) for row in rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    assert (
        count_sequences(rows, 4_096)
        <= math.ceil(sum(row.length for row in rows) / 4_096) + 1
    )
