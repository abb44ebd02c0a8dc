"""Cheap text quality signals, labelling functions that vote on them, and hashed features for a quality scorer."""

import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from stakewatch.llm.ragged import Ragged, code_points_that, split_words

GOOD, ABSTAIN, JUNK = range(3)

# Character classes, and the punctuation found in ordinary prose.
_LOWER, _UPPER, _CASELESS, _DIGIT, _SPACE, _SENTENCE_END, _PUNCTUATION, _SYMBOL = range(
    8
)
_SENTENCE_ENDS = ".?!。！？।؟"
_OTHER_PUNCTUATION = ",;:'\"()-–—’‘“”„«»¿¡…/、，：「」،"
# Combining accents, and the Indic and Thai blocks, whose vowel signs Unicode does not classify as letters.
_COMBINING_MARK_RANGES = slice(0x300, 0x370), slice(0x900, 0xE80)
_POSITION_WEIGHTS = np.random.default_rng(0).integers(1 << 32, size=64, dtype=np.uint32)
# Smoothing prior: ordinary words added to every ratio's denominator, so that short texts never get extreme values.
_PRIOR_WORDS, _WORD_LENGTH = 6, 5
_NUM_BINS = 12


@dataclass(frozen=True)
class LabellingFunction:
    """Votes GOOD if a signal is at most ``good_up_to``, JUNK if it is at least ``junk_from``, and otherwise abstains."""

    signal: str
    good_up_to: float
    junk_from: float

    def votes(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        values = signals[self.signal]
        return np.select(
            [values <= self.good_up_to, values >= self.junk_from], [GOOD, JUNK], ABSTAIN
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_chars", 0.02, 0.06),
    LabellingFunction("words_with_symbols", 0.08, 0.25),
    LabellingFunction("words_without_letters", 0.12, 0.3),
    LabellingFunction("capitals", 0.2, 0.5),
    LabellingFunction("loud_words", 0.05, 0.25),
    LabellingFunction("words_like_the_last", 0.08, 0.3),
    LabellingFunction("words_like_the_last_but_one", 0.1, 0.3),
    LabellingFunction("words_in_runs", 0.03, 0.2),
    LabellingFunction("lack_of_short_words", 0.85, 0.94),
    LabellingFunction("lack_of_sentence_ends", 0.98, 0.997),
)


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_predicate = {
        "lower": _LOWER,
        "upper": _UPPER,
        "alpha": _CASELESS,
        "numeric": _DIGIT,
        "space": _SPACE,
    }
    char_classes = np.select(
        list(map(code_points_that, class_by_predicate)),
        list(class_by_predicate.values()),
        _SYMBOL,
    ).astype(np.uint8)
    for block in _COMBINING_MARK_RANGES:
        char_classes[block][char_classes[block] == _SYMBOL] = _CASELESS
    char_classes[list(map(ord, _SENTENCE_ENDS))] = _SENTENCE_END
    char_classes[list(map(ord, _OTHER_PUNCTUATION))] = _PUNCTUATION
    return char_classes


def _compute_word_features(words: Ragged) -> dict[str, np.ndarray]:
    """Compute character counts and hashes per word. Each row of ``words`` holds one word's code points."""
    code_points = words.values
    lengths = words.lengths
    word_starts = words.starts[:-1]
    char_classes = _build_char_class_table().take(code_points)
    is_letter = char_classes <= _CASELESS
    positions = np.arange(len(code_points)) - np.repeat(word_starts, lengths)
    is_repeated_punct = (
        (code_points == np.roll(code_points, 1))
        & (positions > 0)
        & (char_classes >= _SENTENCE_END)
        & (code_points != ord("."))
    )
    masks = {
        "chars": char_classes != _SPACE,
        "letters": is_letter,
        "capitals": char_classes == _UPPER,
        "caseless": char_classes == _CASELESS,
        "symbols": char_classes == _SYMBOL,
        "echoes": is_repeated_punct,
        "sentence_ends": char_classes == _SENTENCE_END,
    }
    counts = {name: words.sums(mask).astype(np.int32) for name, mask in masks.items()}
    # The identity hash ignores the case of Latin letters, and any non-letters after the first character.
    char_hashes = (
        (code_points | 0x20)
        * (is_letter | (positions == 0))
        * _POSITION_WEIGHTS.take(positions & 63)
    )
    # The shape hash covers a word's first and last characters, with letters and digits mapped to their class.
    shape_codes = np.append(
        np.where(char_classes <= _DIGIT, char_classes, code_points), np.uint32(0)
    )
    shape = np.minimum(counts["letters"], 5).astype(np.uint32)
    for char_idx in (
        word_starts,
        *(np.maximum(words.starts[1:] - offset, word_starts) for offset in (1, 2, 3)),
    ):
        shape = (shape * np.uint32(0x9E3779B1) >> np.uint32(3)) + shape_codes[char_idx]
    return counts | {"identity": words.sums(char_hashes), "shape": shape}


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. ``places`` indexes ``facts``, the features of each distinct word."""

    places: Ragged
    facts: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, starts = split_words(texts)
        encoded = words.dictionary_encode()
        word_features = _compute_word_features(
            Ragged.of_code_points(encoded.dictionary)
        )
        word_ids = Ragged(encoded.indices.to_numpy().astype(np.intp), starts)
        is_nonblank = word_features["chars"].take(word_ids.values) > 0
        return cls(
            Ragged.of_lengths(
                word_ids.values[is_nonblank],
                word_ids.sums(is_nonblank).astype(np.int64),
            ),
            word_features,
        )

    @property
    def counts(self) -> np.ndarray:
        return self.places.lengths

    def each(self, feature: str) -> Ragged:
        return Ragged(self.facts[feature].take(self.places.values), self.places.starts)

    def total(self, per_distinct_word: np.ndarray) -> np.ndarray:
        return self.places.sums(per_distinct_word.take(self.places.values))


def _matches_earlier_word(words: Ragged, lag: int) -> np.ndarray:
    """Return whether each word equals the word ``lag`` positions earlier in the same text."""
    word_hashes = words.values
    matches = np.zeros(len(word_hashes), bool)
    matches[lag:] = word_hashes[lag:] == word_hashes[:-lag]
    for position in range(lag):
        matches[words.starts[:-1][words.lengths > position] + position] = False
    return matches


@dataclass(frozen=True)
class TextProfiler:
    """Computes quality signals, votes and features for batches of texts, without language-specific word lists."""

    labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS
    buckets: int = 1 << 16

    @staticmethod
    def signals(words: Words) -> dict[str, np.ndarray]:
        """Return each signal as a ratio from 0 to 1 per text. Higher values indicate lower quality."""
        word_features = words.facts
        sum_per_text = words.total
        word_hashes = words.each("identity")
        smoothed_count = words.counts + _PRIOR_WORDS
        letters = word_features["letters"]
        matches_lag1 = _matches_earlier_word(word_hashes, 1)
        matches_lag2 = _matches_earlier_word(word_hashes, 2)
        # Function words are short in cased scripts. In caseless scripts, word length is uninformative.
        is_short = (letters > 0) & ((letters <= 3) | (word_features["caseless"] > 0))
        return {
            "symbol_chars": sum_per_text(word_features["symbols"])
            / (sum_per_text(word_features["chars"]) + _PRIOR_WORDS * _WORD_LENGTH),
            "words_with_symbols": sum_per_text(word_features["symbols"] > 0)
            / smoothed_count,
            "words_without_letters": sum_per_text(letters == 0) / smoothed_count,
            "capitals": sum_per_text(word_features["capitals"])
            / (sum_per_text(letters) + _PRIOR_WORDS * _WORD_LENGTH),
            "loud_words": sum_per_text(word_features["echoes"] > 0) / smoothed_count,
            "words_like_the_last": word_hashes.sums(matches_lag1) / smoothed_count,
            "words_like_the_last_but_one": word_hashes.sums(matches_lag2)
            / smoothed_count,
            "words_in_runs": word_hashes.sums(matches_lag1 & matches_lag2)
            / smoothed_count,
            "lack_of_short_words": 1
            - (sum_per_text(is_short) + _PRIOR_WORDS / 2) / smoothed_count,
            "lack_of_sentence_ends": 1
            - (sum_per_text(word_features["sentence_ends"] > 0) + 1) / smoothed_count,
        }

    def patterns(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        """Encode each text's votes as one base-3 integer, with one digit per labelling function."""
        return sum(
            labeller.votes(signals) * 3**i for i, labeller in enumerate(self.labellers)
        )

    def features(
        self, words: Words, signals: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed feature indices: shape unigrams and bigrams per word, and binned signals per text."""
        shapes = words.each("shape").values
        prev_shapes = np.roll(shapes, 1)
        prev_shapes[words.places.starts[:-1][words.counts > 0]] = 0
        bigrams = (prev_shapes * np.uint32(0x9E3779B1) + shapes) >> np.uint32(7)
        binned = [
            zlib.crc32(name.encode())
            + np.floor(np.sqrt(values) * _NUM_BINS).astype(np.int64)
            for name, values in signals.items()
        ]
        return (
            np.stack([shapes, bigrams]) % np.uint32(self.buckets),
            np.array(binned) % self.buckets,
        )
