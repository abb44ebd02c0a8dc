import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakewatch.llm import divergence, queries, queries_sql
from stakewatch.llm.terms import LETTERS, Terms
from stakewatch.sources.tables import table_path
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import SYLLABLES, prose

SCHEMA = "text string, lang string, source string"
TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "abcdefg",
    "x" * 64,
    "É",
    "é",
    "😀",
    "￿",
    " ",
    "7",
    "\0",
    "_",
]


def tokenize(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_divergence(rows, min_documents=10):
    def smoothed_frequencies(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    docs = [(tokenize(text), lang or "", source or "") for text, lang, source in rows]
    result = []
    for lang in {lang for _, lang, _ in docs}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in docs if doc_lang == lang
        ]
        doc_freqs = Counter(term for terms, _ in lang_docs for term in set(terms))
        vocab = [term for term, count in doc_freqs.items() if count >= min_documents]
        counts = {source: Counter() for _, source in lang_docs}
        for terms, source in lang_docs:
            counts[source].update(terms)
        q, source_freqs = smoothed_frequencies(
            sum(counts.values(), Counter()), vocab
        ), {name: smoothed_frequencies(counts[name], vocab) for name in counts}
        for source, p in source_freqs.items():
            pairs = {
                name.encode(): sum(
                    term_divergence(p[t], source_freqs[name][t]) for t in vocab
                )
                for name in source_freqs
                if name != source
            }
            overrepresented = {
                t: term_divergence(p[t], q[t])
                for t in vocab
                if counts[source][t] and p[t] > q[t]
            }
            for part, scores, top_k in (
                ("pair", pairs, None),
                ("term", overrepresented, 10),
            ):
                ranked = sorted(scores, key=lambda item: (-scores[item], item))[:top_k]
                result += [
                    (lang, source, part, item.decode(), scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result)


def found(audit_df):
    return sorted(map(tuple, audit_df.collect()))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=12,
    )
)
def test_pointer_sort_matches_stable_sort(texts):
    words = [term for text in texts for term in tokenize(text)]
    terms = Terms.of(pa.array(["skipped", *texts], pa.string())[1:], LETTERS)
    assert terms.spelled().to_pylist() == [word.decode() for word in words]
    expected = [
        [i for i, other in enumerate(words) if other == word]
        for word in sorted(set(words))
    ]
    assert [run.tolist() for run in terms.equal_runs().rows()] == expected


@pytest.mark.parametrize(
    ("shard_bytes", "tile_terms", "tile_sources"), [(1 << 20, 2_048, 256), (700, 16, 3)]
)
def test_matches_brute_force_for_any_shard_and_tile_size(
    spark, shard_bytes, tile_terms, tile_sources
):
    rng, rows = random.Random(31), []
    for _ in range(600):
        source = rng.choice([0] * 5 + list(range(10)))
        text = prose(rng, rng.randint(0, 60), syllables=SYLLABLES[source : source + 4])
        rows.append((text, rng.choice(["aa", "aa", "bb"]), f"site{source}"))
    counts_df = divergence.count_terms(
        spark.createDataFrame(rows, SCHEMA), shard_bytes=shard_bytes
    )
    audit_df = divergence.audit_sources(
        counts_df, tile_terms=tile_terms, tile_sources=tile_sources
    )
    assert found(audit_df) == brute_force_divergence(rows)


def test_count_terms_returns_term_and_document_frequencies(spark):
    docs_df = spark.createDataFrame(
        [("To be, or not to be", "en", "a"), ("2be", "en", "a"), ("42", "en", "b")],
        SCHEMA,
    )
    assert {row[1:3]: row[3:] for row in divergence.count_terms(docs_df).collect()} == {
        ("a", None): (7, 2),
        ("a", "be"): (3, 2),
        ("a", "to"): (2, 1),
        ("a", "or"): (1, 1),
        ("a", "not"): (1, 1),
        ("b", None): (0, 1),
    }


def test_merged_partial_counts_match_full_audit(spark):
    # "rare" reaches the ten-document minimum only after both batches are merged.
    old_rows = [("rare word word", "en", "a")] * 6 + [("word", "en", "b")] * 5
    new_rows = [("rare word", "en", "a")] * 3 + [
        ("rare", "en", "c"),
        (None, None, None),
    ]
    partial_counts = [
        divergence.count_terms(spark.createDataFrame(rows, SCHEMA))
        for rows in (old_rows, new_rows, [])
    ]
    assert found(
        divergence.audit_sources(divergence.merge_term_counts(*partial_counts))
    ) == brute_force_divergence(old_rows + new_rows)


def test_frequencies_stay_exact_for_trillions_of_occurrences(spark):
    large_count = 3 * 10**12 - 2
    rows = [
        ("en", "a", "x", large_count, 10),
        ("en", "a", "y", 10**12 - 2, 10),
        ("en", "b", "x", large_count, 10),
    ]
    rows += [
        ("en", "b", "y", large_count, 10),
        ("en", "a", None, 0, 10),
        ("en", "b", None, 0, 10),
    ]
    counts_df = spark.createDataFrame(
        rows,
        "lang string, source string, term string, occurrences long, documents long",
    )
    distance = 250_000_000**2 // 1_250_000_002 + 250_000_000**2 // 750_000_002
    assert [
        row.value
        for row in divergence.audit_sources(counts_df).filter("part = 'pair'").collect()
    ] == [distance] * 2


def test_handles_edge_case_rows(spark, tmp_path):
    tied_terms = " ".join(["😀", "￿", "É", "é", *"abcdefgh"])
    rows = (
        [(tied_terms, None, "tied")] * 10
        + [("nine", "", None)] * 9
        + [("Ten " + "z" * 300_000, "", "")] * 10
    )
    rows += [
        (None, None, "wordless"),
        ("", None, "blank"),
        ("few", "bare", "a"),
        (None, "bare", "b"),
    ]
    rows += [("only one", "lonely", "a")] * 10 + [
        (prose(random.Random(32), 100_000) + " ten", "", "long")
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS value", "3 AS `a.b`"
    )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    audit_df = queries.source_divergence(spark, str(tmp_path))
    assert found(audit_df) == brute_force_divergence(rows)
    assert_same_rows(audit_df, run_sql(str(tmp_path), queries_sql.SOURCE_DIVERGENCE))
    assert divergence.audit_sources(divergence.count_terms(docs_df.limit(0))).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    audit_df = queries.source_divergence(spark, sample_dir)
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(audit_df, run_sql(sample_dir, queries_sql.SOURCE_DIVERGENCE))
