"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

import random
import re

import pytest

from stakewatch.llm import queries, toxicity
from stakewatch.llm.lexicon import Lexicon, normalize_text
from stakewatch.sources.tables import read_table
from tests.llm.texts import documents, prose, words


def hits(text, lexicon=Lexicon()):
    return lexicon.weigh(" " + normalize_text(text))[1]


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ＩＤＩＯＴ",
        "id​iot",
        "idiots",
        "you,idiot",
        "@idiot",
        "idiot$$$",
    ],
)
def test_matches_obfuscated_terms(text):
    assert hits(f"what an {text} here") == ["idiot*"]


def test_normalizes_lowercase_homoglyphs_and_uncommon_leetspeak_digits():
    assert hits("ıdıot, dis9usting, мoron, losεr, тrasһ") == [
        "disgusting",
        "idiot*",
        "loser",
        "moron*",
        "trash",
    ]
    assert normalize_text("In 1969, Мир") == "in 1969 mиp "


def test_matches_whole_words_and_phrases_and_skips_exceptions():
    assert hits("1oser, $cum and m0r0n") == ["loser", "moron*", "scum"]
    assert hits("closer to an oxymoron in 1337") == []
    assert hits("Shut\n up") == ["shut up"]
    assert hits("empty the trash can") == []
    assert hits("the trash can is trash") == ["trash"]


def test_hits_are_weighted_and_normalized_by_length():
    lexicon = Lexicon({"bad": 0.5, "bad*": 0.25, "vile": 1.0}, ())
    assert lexicon.weigh(" bad badly vile " + "word " * 47)[0] == pytest.approx(
        1.75 / 100
    )


def test_learns_new_terms_but_ignores_terms_from_near_duplicates(spark):
    rng = random.Random(10)
    insults = ["zorgax", "zorgel", "zorgim", "zorgut", "quib"]

    def make_text(is_toxic):
        tokens = (
            words(rng, 120)
            + ["clown"]
            + (rng.choices(insults, k=3) if is_toxic else [])
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    duplicated_text = make_text(True) + " harmlessword"
    toxic_flags = [i % 6 == 0 for i in range(360)] + [True] * 40
    texts = [make_text(flag) for flag in toxic_flags[:360]] + [
        f"{duplicated_text} {i}" for i in range(40)
    ]
    labels = spark.createDataFrame(
        [(i, int(flag)) for i, flag in enumerate(toxic_flags)], "doc_id long, toxic int"
    )
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels)
    assert {"quib", "zorg*"} <= set(lexicon.terms)
    assert not {"harmlessword", "clown"} & set(lexicon.terms)
    unseen_docs = documents(spark, [make_text(i % 2) for i in range(40)])
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(unseen_docs, lexicon).collect()
    ) == list(range(0, 40, 2))


def test_digit_one_matches_any_i_or_l_but_the_letters_stay_distinct():
    lexicon = Lexicon({"illiberal lilliputian": 1.0, "fail": 1.0}, ("email fail",))
    assert hits("1111bera1 11111put1an, fa11", lexicon) == [
        "fail",
        "illiberal lilliputian",
    ]
    assert hits("fall, lllberal lilliputian, ema11 fa1l", lexicon) == []


def test_matches_terms_in_scripts_without_spaces():
    lexicon = Lexicon({"笨蛋": 1.0, "idiot": 1.0}, ("笨蛋糕",))
    assert hits("你真是个笨蛋啊，是idiot吗", lexicon) == ["idiot", "笨蛋"]
    assert hits("我买了笨蛋糕和鸡蛋", lexicon) == []


def test_scores_match_naive_reference_implementation(spark):
    terms = {"vile": 1.0, "lose*": 0.5, "loser": 0.75, "so ill": 0.25}
    exceptions = ("vile weather", "a loser buys")
    lexicon = Lexicon(terms, exceptions)
    rng = random.Random(12)
    vocabulary = "vile viie lose loser losers close so ill weather a buys oil".split()
    substitutions = {
        "o": "oO0о",
        "e": "e3е",
        "s": "s5",
        "i": "iі1",
        "l": "l1",
        "a": "aа",
    }
    canonical_chars = {
        variant: char
        for char, variants in substitutions.items()
        for variant in variants
        if variant != "1"
    }

    def make_text():
        chars = "".join(
            word + rng.choice([" ", ", ", ".\n"])
            for word in rng.choices(vocabulary, k=60)
        )
        return "".join(rng.choice(substitutions.get(char, char)) for char in chars)

    def compute_density(text):
        raw_tokens = text.replace(",", "").replace(".", "").split()
        tokens = [
            (
                word
                if word.isdigit()
                else "".join(canonical_chars.get(char, char) for char in word)
            )
            for word in raw_tokens
        ]

        def matches_at(phrase, pos):
            patterns = [
                re.sub("[il]", r"[\g<0>1]", word).replace("*", ".*")
                for word in phrase.split()
            ]
            return pos + len(patterns) <= len(tokens) and all(
                map(re.fullmatch, patterns, tokens[pos:])
            )

        positions = range(len(tokens))
        excluded = {
            pos + n
            for phrase in exceptions
            for pos in positions
            if matches_at(phrase, pos)
            for n in range(len(phrase.split()))
        }
        weights = (
            max((terms[t] for t in terms if matches_at(t, pos)), default=0)
            for pos in positions
            if pos not in excluded
        )
        return sum(weights) / (len(tokens) + 50)

    texts = [make_text() for _ in range(300)]
    expected_odds = [
        (compute_density(text) / lexicon.midpoint) ** lexicon.slope for text in texts
    ]
    scores = [
        row.score
        for row in sorted(
            toxicity.score_toxicity(documents(spark, texts), lexicon).collect()
        )
    ]
    assert scores == pytest.approx(
        [odds / (1 + odds) for odds in expected_odds], abs=1e-12
    )


def test_learning_does_not_cap_term_count_or_length(spark):
    rng = random.Random(13)
    slurs = ["".join(rng.choices("bcdfgjqwxz", k=9)) for _ in range(6_000)] + [
        "z" * 60,
        "这是蠢货吧",
    ]
    texts = [
        " ".join(rng.sample(slurs, len(slurs)) if i < 8 else words(rng, 50))
        for i in range(100)
    ]
    labels = spark.createDataFrame(
        [(i, i < 8) for i in range(100)], "doc_id long, toxic boolean"
    )
    assert {*slurs[:-1], "蠢 货"} <= set(
        toxicity.learn_lexicon(documents(spark, texts), labels).terms
    )


def test_score_equal_to_threshold_is_toxic(spark):
    docs = documents(spark, [prose(random.Random(14), 100) + " idiot"])
    score = toxicity.score_toxicity(docs).first().score
    assert [
        toxicity.drop_toxic(docs, Lexicon(), threshold).count()
        for threshold in (score, score + 1e-12)
    ] == [0, 1]


def test_handles_edge_case_documents_and_labels(spark):
    long_text = prose(random.Random(11), 60_000)
    texts = [
        None,
        "",
        "stupid idiot",
        "stupid idiot",
        long_text + " idiot",
        long_text + " idiot" * 2_000,
    ]
    docs = documents(spark, texts).selectExpr("*", "'x' AS score", "1 AS toxic")
    labels = spark.createDataFrame(
        [(None, 1), (0, None), (1, 0), (2, 1), (2, 0), (99, 1)],
        "doc_id long, toxic int",
    )
    for training_labels in (labels, labels.limit(0)):
        lexicon = toxicity.learn_lexicon(docs, training_labels)
        scores = [
            row.score
            for row in sorted(toxicity.score_toxicity(docs, lexicon).collect())
        ]
        assert scores[:2] == [0, 0] and scores[2] == scores[3] > 0.7
        assert 0 < scores[4] < 0.01 and scores[5] > 0.7
    assert toxicity.score_toxicity(
        docs.limit(0), toxicity.learn_lexicon(docs.limit(0), labels)
    ).isEmpty()


def test_held_out_recall_and_precision(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.97 * sum(row.predicted for row in rows)
