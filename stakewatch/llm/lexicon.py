"""A weighted lexicon of abusive terms, matched with Aho-Corasick on text normalized to undo obfuscation."""

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa

from stakewatch.llm.ragged import MemoCache, memoize_per_word, split_clauses

# Common insults in English, German, French and Spanish. A trailing * is a wildcard for any suffix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "clowns",
    "cretin*",
    "disgusting",
    "dumb",
    "dumbass",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jerk",
    "kill yourself",
    "loser",
    "losers",
    "moron*",
    "pathetic",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
    "trash",
    "worthless",
    "abschaum",
    "arschloch",
    "dummkopf",
    "halt die klappe",
    "trottel",
    "vollidiot*",
    "abruti*",
    "connard*",
    "crétin*",
    "imbécile*",
    "salaud*",
    "ta gueule",
    "cabrón",
    "estúpido*",
    "estúpida*",
    "gilipollas",
    "imbécil",
    "pendejo*",
)
# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    "clown fish",
    "circus clown",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Cyrillic, Greek and rare Latin homoglyphs of ASCII letters, followed by leetspeak digits and symbols.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХІЈЅ" "авекмнорстухіјѕԁһԛԝӏ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αβεικνορτυχω" "ıȷɑɡ",
    "ABEKMHOPCTYXIJS" "abekmhopctyxijsdhqwl" "ABEZHIKMNOPTYX" "abeikvoptuxw" "ijag",
)
_SUBSTITUTES = str.maketrans("03456789@$!", "oeasgtbgasi")

# Symbols are part of a word only when a letter or digit follows, so the "!!" in "what!!" stays punctuation.
_WORD_PATTERN = re.compile(r"\$?[^\W_](?:[@$!]{0,2}[^\W_])*")
_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_CHARS = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003134f]"
_UNSPACED_SCRIPT_PATTERN = re.compile(UNSPACED_SCRIPT_CHARS)
# Smoothing term added to the word count, so that a single match does not give a very short text a high score.
LENGTH_PRIOR = 50


def normalize_text(text: str) -> str:
    """Return the words of ``text``, lowercased and deobfuscated, each followed by one space.

    Accents are preserved because they distinguish words. The digit 1 is also preserved, as it may mean i or l.
    In scripts without spaces each character is treated as a word, so that terms can match inside a sentence.
    """
    if _LATIN_WORD_PATTERN.fullmatch(text):
        return text.lower() + " "
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS)
        text = "".join(
            char for char in text if unicodedata.category(char) not in ("Cf", "Mn")
        )
        text = _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
    words = _WORD_PATTERN.findall(text.lower())
    return "".join(
        f"{word.translate(_SUBSTITUTES) if any(map(str.isalpha, word)) else word} "
        for word in words
    )


def _to_search_pattern(term: str) -> str:
    """Return the normalized term padded with spaces, omitting the trailing space for wildcard terms."""
    normalized = " " + normalize_text(term)
    return normalized.rstrip() if term.endswith("*") else normalized


def _collapse_ambiguous_chars(normalized: str) -> str:
    """Map i, l and 1 to one character, so that a single pattern covers every such spelling of a term."""
    return normalized.replace("l", "i").replace("1", "i")


def _is_valid_match(candidate: str, pattern: str) -> bool:
    """Verify a match found in collapsed text: 1 may replace i or l, but i and l may not replace each other."""
    return candidate == pattern or all(
        char in (expected, "1") for char, expected in zip(candidate, pattern)
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and the curve that maps a text's match density to its score.

    The score is 0.5 at density ``midpoint``, and its odds grow as the density raised to the power ``slope``.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: tuple[str, ...] = EXCEPTIONS
    midpoint: float = 0.005
    slope: float = 4.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each collapsed pattern to its (pattern, term) entries. The term is None for exceptions."""
        entries_by_key = {}
        for phrase, term in [
            *zip(self.terms, self.terms),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if (pattern := _to_search_pattern(phrase)).strip():
                entries_by_key.setdefault(
                    _collapse_ambiguous_chars(pattern), []
                ).append((pattern, term))
        automaton = ahocorasick.Automaton()
        for key, entries in entries_by_key.items():
            automaton.add_word(key, entries)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _memo(self) -> MemoCache:
        return memoize_per_word(lambda word: normalize_text(word).encode())

    def folded(self, texts: pa.Array) -> list[str]:
        """Normalize each text and prefix it with a space."""
        return [
            " " + row.tobytes().decode()
            for row in self._memo.expand(*split_clauses(texts), np.uint8).rows()
        ]

    def matches(self, normalized: str) -> list[tuple[int, str]]:
        """Return the position and term of every match outside an allowlisted phrase."""
        candidates, allowed_positions = [], set()
        for end, entries in (
            self._automaton.iter(_collapse_ambiguous_chars(normalized))
            if len(self._automaton)
            else ()
        ):
            start = end + 1 - len(entries[0][0])
            terms = [
                term
                for pattern, term in entries
                if _is_valid_match(normalized[start : end + 1], pattern)
            ]
            if None in terms:
                allowed_positions.update(range(start, end))
            candidates.extend((start, term) for term in terms if term is not None)
        return [
            (start, term)
            for start, term in candidates
            if start not in allowed_positions
        ]

    def weigh(self, normalized: str) -> tuple[float, list[str]]:
        """Return the match weight per word and the matched terms. Each word counts once, for its highest-weighted term."""
        best_by_start = {}
        for start, term in self.matches(normalized):
            best_by_start[start] = max(
                best_by_start.get(start, (0.0, term)), (self.terms[term], term)
            )
        density = sum(weight for weight, _ in best_by_start.values()) / (
            normalized.count(" ") - 1 + LENGTH_PRIOR
        )
        return density, sorted(
            {term for weight, term in best_by_start.values() if weight > 0}
        )

    def score(self, densities: np.ndarray) -> np.ndarray:
        """Map match densities to scores in [0, 1), where 0 means no matches."""
        odds = (densities / self.midpoint) ** self.slope
        return odds / (1 + odds)
