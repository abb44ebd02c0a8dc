import hashlib
import itertools
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stakewatch.llm import bpe, queries
from stakewatch.llm.pretokenize import find_piece_starts
from stakewatch.llm.ragged import Ragged
from stakewatch.sources.tables import read_table
from tests.llm.texts import documents, prose

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def reference_encoding(path):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={}
    )


def pretokenize(texts):
    content = Ragged.of_bytes(pa.array(texts, pa.string()))
    boundaries = [*find_piece_starts(content).tolist(), len(content.values)]
    return [
        content.values[start:end].tobytes().decode()
        for start, end in itertools.pairwise(boundaries)
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("' \nslre1!", repeat=size)
    ]
    assert pretokenize(texts) == [
        piece for text in texts for piece in regex.findall(PATTERN, text)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("'stmdrvel S1²é日🙂.\t\n 　́", max_size=30), max_size=5))
def test_pretokenizer_matches_regex_on_random_texts(texts):
    assert pretokenize(texts) == [
        piece for text in texts for piece in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_ids_and_offsets_match_tiktoken_and_round_trip(spark, tokenizer_dir, name):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 97) if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        None,
        "",
        "same",
        "same",
        prose(random.Random(9), 50_000),
        "ab" * 20_000,
        " " * 3_000 + "x",
        "\x1c\x85 a",
    ]
    texts += [
        "<|endoftext|> we'll've 'S 12345 ½",
        "".join(f"a{chr(cp)}1{chr(cp)}" for cp in code_points),
    ]
    ranks = bpe.load_ranks(f"{tokenizer_dir}/{name}")
    reference = reference_encoding(f"{tokenizer_dir}/{name}")
    docs_df = documents(spark, texts).selectExpr("*", "1 AS ids", "2 AS decoded")
    rows = sorted(bpe.decode(bpe.encode(docs_df, ranks), ranks).collect())
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == reference.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()
        tokens = [
            row.decoded[start:end]
            for start, end in itertools.pairwise([*row.offsets, len(row.decoded)])
        ]
        assert tokens == reference.decode_tokens_bytes(row.ids)
    assert bpe.decode(bpe.encode(docs_df.limit(0), ranks), ranks).isEmpty()


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(
    spark, tokenizer_dir
):
    ranks = bpe.load_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    ids_df = spark.createDataFrame(
        [(1, None), (2, [ranks[b"a"], -1, None, 10**6])], "id int, ids array<int>"
    )
    assert [
        row.decoded.decode() for row in sorted(bpe.decode(ids_df, ranks).collect())
    ] == ["", "a���"]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, ranks), ranks)
        .select("decoded")
        .first()
        .decoded.decode()
        == "a�"
    )


def test_sample_data_matches_tiktoken(spark, sample_dir, tokenizer_dir):
    encoding = reference_encoding(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = encoding.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)
