"""Toxicity scoring with a weighted lexicon whose terms and weights can be learned from labels.

Training uses Spark to count the toxic and clean examples that contain each word and stem.
Scoring broadcasts the lexicon, processes full texts and requires no shuffle.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.lexicon import UNSPACED_SCRIPT_CHARS, Lexicon
from stakewatch.llm.ragged import Ragged
from stakewatch.llm.runtime import column, model_udf, sample_predicate, with_fields
from stakewatch.llm.shingles import Shingler
from stakewatch.sources.folders import materialize

# Prior odds that a term is abusive, for an arbitrary word and for one already in the lexicon.
_UNLISTED_ODDS, _LISTED_ODDS = 1e-3, 50.0
_STEM_LENGTHS = range(4, 9)
_MIN_WORDS_PER_STEM = 3
_MIN_WEIGHT = 0.2
_BANDS, _BAND_SIZE = 16, 4
# The fraction of labels assumed to be wrong when calibrating the score curve.
_LABEL_NOISE = 0.01
_SCORES_SCHEMA = "struct<score: double, terms: array<string>>"


def _preprocess_texts(tools: tuple[Shingler, Lexicon], texts: pa.Array) -> pa.Array:
    """Compute MinHash signatures and normalized texts in one UDF, as each UDF in a task needs its own worker process."""
    shingler, lexicon = tools
    fields = [
        shingler.sketch(texts).field("signature"),
        pa.array(lexicon.folded(texts), pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["signature", "folded"])


def _match_terms(lexicon: Lexicon, folded: pa.Array) -> pa.Array:
    terms = [
        list({term for _, term in lexicon.matches(text)}) for text in folded.to_pylist()
    ]
    return pa.array(terms, pa.list_(pa.string()))


def _compute_densities(lexicon: Lexicon, folded: pa.Array) -> pa.Array:
    return pa.array(
        [lexicon.weigh(text)[0] for text in folded.to_pylist()], pa.float64()
    )


def _score_texts(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    densities, terms = zip(*map(lexicon.weigh, lexicon.folded(texts)))
    fields = [
        lexicon.score(np.array(densities)),
        pa.array(terms, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(fields, ["score", "terms"])


@dataclass(frozen=True)
class _EvidenceModel:
    """Assumes examples with a neutral term are toxic at the ``base`` rate, and those with an abusive term nearly always."""

    base: float

    def log_odds(
        self, toxic_count: Column | int, clean_count: Column | int, prior_odds: float
    ) -> Column | float:
        abusive_rate = self.base + 0.9 * (1 - self.base)
        return (
            toxic_count * math.log(abusive_rate / self.base)
            + clean_count * math.log(0.1)
            + math.log(prior_odds)
        )

    def weight(self, toxic_count: int, clean_count: int, prior_odds: float) -> float:
        """Return the posterior probability that a term is abusive, multiplied by its precision."""
        return (
            (1 + math.tanh(self.log_odds(toxic_count, clean_count, prior_odds) / 2))
            / 2
            * (toxic_count + 1)
            / (toxic_count + clean_count + 1)
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, lexicon: Lexicon
) -> tuple[DataFrame, float]:
    """Return the normalized texts of a bounded sample of labelled documents, and the toxic base rate.

    Near-duplicates are removed. Otherwise every rare word in a heavily duplicated toxic text would look abusive.
    """
    spark = docs.sparkSession
    labels = labels.filter(F.col("id").isNotNull() & F.col("toxic").isNotNull())
    sampled_labels = labels.filter(
        sample_predicate(F.col("id"), labels.count(), max_examples)
    )
    sampled_labels = (
        sampled_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .limit(max_examples)
    )
    tools = Shingler(hashes=_BANDS * _BAND_SIZE), lexicon
    preprocess_udf = model_udf(
        spark, tools, _preprocess_texts, "struct<signature: binary, folded: string>"
    )
    labelled_df = docs.join(F.broadcast(sampled_labels), "id").withColumn(
        "key", F.xxhash64("id", "text")
    )
    examples = materialize(
        with_fields(labelled_df, preprocess_udf("text"), "signature", "folded").drop(
            "id", "text"
        )
    )
    sample = (
        examples.select("key", "toxic", "signature")
        .distinct()
        .limit(max_examples)
        .toArrow()
        .sort_by("key")
    )
    if not sample.num_rows:
        return examples.limit(0), 0.5
    bands = Ragged.of_bytes(
        sample["signature"].combine_chunks(), np.uint64
    ).values.reshape(-1, _BANDS)
    is_toxic = sample["toxic"].to_numpy()
    is_first = np.ones(len(bands), bool)
    for band_keys in bands.T + is_toxic.astype(np.uint64):
        is_first &= (
            np.bincount(
                np.unique(band_keys, return_index=True)[1], minlength=len(band_keys)
            )
            > 0
        )
    deduplicated_keys = spark.createDataFrame(sample.filter(is_first).select(["key"]))
    base_rate = (is_toxic[is_first].sum() + 1) / (is_first.sum() + 2)
    return examples.join(F.broadcast(deduplicated_keys), "key").select(
        "toxic", "folded"
    ), float(base_rate)


def _count_terms_by_label(terms: DataFrame) -> DataFrame:
    is_toxic = F.col("toxic")
    return terms.groupBy("term").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )


def _find_candidate_terms(examples: DataFrame, evidence: _EvidenceModel) -> list[str]:
    """Return the words and stems that are likely abusive, pooling each stem's counts over its words.

    Character bigrams are also included for scripts written without spaces.
    """
    bigrams = F.regexp_extract_all(
        "folded", F.lit(f" (?=({UNSPACED_SCRIPT_CHARS} {UNSPACED_SCRIPT_CHARS}))")
    )
    distinct_tokens = F.array_union(F.split("folded", " "), bigrams)
    word = F.col("term")
    word_counts = _count_terms_by_label(
        examples.select("toxic", F.explode(distinct_tokens).alias("term"))
    ).filter(word.rlike(r"\p{L}"))
    stems = [
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    words_and_stems = word_counts.select(
        F.explode(F.array_compact(F.array(word, *stems))).alias("term"),
        "toxic",
        "clean",
    )
    terms = words_and_stems.groupBy("term").agg(
        evidence.log_odds(F.sum("toxic"), F.sum("clean"), _UNLISTED_ODDS).alias(
            "log_odds"
        ),
        F.count_if(F.col("toxic") > 0).alias("words"),
    )
    terms = terms.filter(
        (F.col("log_odds") > -1)
        & (~word.endswith("*") | (F.col("words") >= _MIN_WORDS_PER_STEM))
    )
    return sorted(row.term for row in terms.collect())


def _calibrate_lexicon(
    lexicon: Lexicon, densities: np.ndarray, is_toxic: np.ndarray
) -> Lexicon:
    """Grid-search the maximum-likelihood score curve, regularized towards the current one for small samples."""

    def loss(candidate: Lexicon) -> float:
        probability = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * candidate.score(densities)
        penalty = (
            math.log(candidate.midpoint / lexicon.midpoint) ** 2
            + math.log(candidate.slope / lexicon.slope) ** 2
        )
        return (
            4 * penalty - np.log(np.where(is_toxic, probability, 1 - probability)).sum()
        )

    midpoints = lexicon.midpoint * np.geomspace(1 / 16, 16, 49)
    slopes = lexicon.slope * np.geomspace(1 / 2, 2, 5)
    return min(
        (
            replace(lexicon, midpoint=float(m), slope=float(s))
            for m in midpoints
            for s in slopes
        ),
        key=loss,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    start: Lexicon = Lexicon(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 30_000,
) -> Lexicon:
    """Extend and reweight the ``start`` lexicon using at most ``max_examples`` labelled documents.

    Adds every word and stem with enough evidence, drops existing terms that the labels contradict, and calibrates
    the score curve. Texts and words are never truncated, and duplicate rows and near-duplicates count once.
    Null ids and labels are ignored, an id with conflicting labels is toxic, and a null text is treated as empty.
    With no labelled documents, the result gives the same scores as ``start``.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    labels_df = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("toxic"),
    )
    examples, base_rate = _sample_examples(
        texts_df, labels_df, max_examples, replace(start)
    )
    evidence = _EvidenceModel(base_rate)
    priors = dict.fromkeys(_find_candidate_terms(examples, evidence), _UNLISTED_ODDS)
    priors |= dict.fromkeys(start.terms, _LISTED_ODDS)

    match_udf = model_udf(
        spark,
        replace(start, terms=dict.fromkeys(priors, 1.0)),
        _match_terms,
        "array<string>",
    )
    counts = _count_terms_by_label(
        examples.select("toxic", F.explode(match_udf("folded")).alias("term"))
    ).collect()
    learned = {
        term: evidence.weight(toxic_count, clean_count, priors[term])
        for term, toxic_count, clean_count in counts
    }
    weights = {
        **start.terms,
        **{
            term: weight * start.terms.get(term, 1.0)
            for term, weight in learned.items()
        },
    }
    selected_terms = sorted(
        term for term in weights if learned.get(term, 1) >= _MIN_WEIGHT
    )
    lexicon = replace(start, terms={term: weights[term] for term in selected_terms})

    density_udf = model_udf(spark, replace(lexicon), _compute_densities, "double")
    sample = (
        examples.select(density_udf("folded").alias("density"), "toxic")
        .limit(max_examples)
        .toArrow()
        .sort_by("density")
    )
    return _calibrate_lexicon(
        lexicon, sample["density"].to_numpy(), sample["toxic"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, and the lexicon ``terms`` matched in the text.

    The score depends only on the full text, so identical texts get the same score. It increases with the
    matched weight per word; a text that is null, empty or has no matches scores 0. Existing ``score`` and
    ``terms`` columns are replaced, and all others are preserved. An empty input gives an empty result.
    """
    score_udf = model_udf(
        docs.sparkSession, replace(lexicon), _score_texts, _SCORES_SCHEMA
    )
    return with_fields(docs, score_udf(column(text_column)), "score", "terms")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    score_udf = model_udf(
        docs.sparkSession, replace(lexicon), _score_texts, _SCORES_SCHEMA
    )
    return docs.filter(score_udf(column(text_column))["score"] < threshold)
