import random

import numpy as np
import pytest

from stakewatch.llm import language, queries
from stakewatch.sources.tables import read_table
from tests.llm.texts import documents, prose

# Synthetic languages.
VOCABULARIES = {
    "aa": {},
    "bb": {
        "syllables": ["sch", "ung", "ei", "keit", "ü", "ber", "ka"],
        "short_words": ["der", "und", "in"],
    },
    "cc": {"syllables": ["жа", "ло", "ми", "ще", "ны"], "short_words": ["и", "на"]},
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    langs = ["aa"] * 600 + ["bb"] * 200 + ["cc"] * 3
    rows = [
        (doc_id, prose(rng, 60, **VOCABULARIES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (None, "kalo", "aa"),
        (900, None, "aa"),
        (901, "kalo", None),
        (902, "123", "zz"),
    ]
    return language.train_language_model(
        spark.createDataFrame(rows, SCHEMA), max_documents=600, steps=500
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, texts).selectExpr("*", "'x' AS score", "'y' AS lang_pred")
    return [
        (row.lang_pred, row.score, row.rejected)
        for row in sorted(language.identify_languages(docs, model).collect())
    ]


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    rng = random.Random(17)
    langs = list(VOCABULARIES) * 20
    assert model.languages == ("aa", "bb", "cc")
    predictions = predict_languages(
        spark,
        model,
        [prose(rng, rng.randint(5, 90), **VOCABULARIES[lang]) for lang in langs],
    )
    assert [lang for lang, _, _ in predictions] == langs


def test_rejects_unknown_script(spark, model):
    known, unknown = predict_languages(
        spark, model, [prose(random.Random(18), 200), "αυτό είναι ένα άλλο αλφάβητο"]
    )
    assert known[1] > 0.9
    assert unknown[0] in model.languages and unknown[1] < 0.6 and unknown[2]


def test_training_reads_past_the_prefix_of_texts_without_spaces(spark):
    rng = random.Random(27)
    alphabets = {"xx": "абвгдежз", "yy": "αβγδεζηθ"}
    prefix = "".join(rng.choices("abcdefgh", k=2_000))
    langs = ["xx", "yy"] * 15
    texts = [prefix + "".join(rng.choices(alphabets[lang], k=600)) for lang in langs]
    docs = spark.createDataFrame(zip(range(30), texts, langs), SCHEMA)
    assert [
        row[0]
        for row in predict_languages(
            spark, language.train_language_model(docs, steps=300), texts
        )
    ] == langs


def test_passages_cover_the_whole_text():
    text = prose(random.Random(28), 5_000) + " " + "字" * 5_000 + " end"
    passages = language.split_passages(text, np.random.default_rng(0))
    assert "".join(passages) == text and max(map(len, passages)) < 1_000


def test_predictions_match_mean_pooling_reference(spark, model):
    rng = random.Random(29)
    texts = [
        f"{prose(rng, 3)}\n{prose(rng, 3, **vocab)}, 12 x-y!"
        for vocab in VOCABULARIES.values()
        for _ in range(9)
    ]
    for text, (lang, score, _) in zip(texts, predict_languages(spark, model, texts)):
        ngrams = language.hash_char_ngrams([text], model.embeddings.shape[1]).values
        exp_logits = np.exp(
            model.embeddings[:, ngrams].mean(axis=1, dtype=float)
            @ model.weights
            / model.temperature
        )
        assert (lang, score) == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4),
        )


def test_hashes_char_ngrams_of_each_word():
    text = "Abab, baba 7 éa"
    padded = [" abab ", " baba ", " éa "]
    ngrams = [
        word[i : i + n]
        for word in padded
        for i in range(6)
        for n in range(2, 6)
        if i + n <= len(word)
    ]
    hashes = language.hash_char_ngrams([text], 1 << 30).values.tolist()
    assert list(map(hashes.index, hashes)) == list(map(ngrams.index, ngrams))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    ngrams = language.hash_char_ngrams(["kalo mi", "und", "kalo"], 20)
    targets = [0, 2, 1]
    embeddings = rng.normal(size=(20, 4))
    weights = rng.normal(size=(4, 3))

    def compute_loss():
        logits = [embeddings[row].mean(axis=0) @ weights for row in ngrams.rows()]
        return sum(
            np.log(np.exp(row).sum()) - row[target]
            for row, target in zip(logits, targets)
        )

    active_rows, active_grads, weight_grads = language.compute_gradients(
        embeddings, weights, ngrams, np.array(targets)
    )
    embedding_grads = np.zeros_like(embeddings)
    embedding_grads[active_rows] = active_grads
    for params, expected in ((embeddings, embedding_grads), (weights, weight_grads)):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                expected[index], abs=1e-4
            )


def test_tie_resolves_to_first_language(spark):
    uniform_model = language.LanguageModel(
        ("aa", "bb"), np.ones((2, 8), np.float32), np.ones((2, 2), np.float32)
    )
    assert predict_languages(spark, uniform_model, ["kalo"]) == [("aa", 0.5, False)]


def test_edge_cases(spark, model):
    rng = random.Random(19)
    mixed_text = prose(rng, 5_000) + " " + prose(rng, 60_000, **VOCABULARIES["bb"])
    predictions = predict_languages(
        spark, model, [None, "", " 12 ?! ½", "a", "a", mixed_text]
    )
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert predictions[3] == predictions[4] and predictions[3][0] in model.languages
    assert predictions[5][0] == "bb"
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, language.train_language_model(spark.createDataFrame([], SCHEMA)), ["a"]
    ) == [("und", 0.0, True)]


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    accuracy = sum(row.lang_pred == row.lang for row in rows) / len(rows)
    assert accuracy >= 0.98
    assert sum(row.score for row in rows) / len(rows) == pytest.approx(
        accuracy, abs=0.04
    )
