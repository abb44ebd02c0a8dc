"""Byte-level BPE pre-tokenisation using a parallel prefix scan instead of a regular expression.

The piece boundaries match those of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point is assigned a character class, which also encodes the short lookahead the pattern needs.
Each class defines a transition function of a small finite automaton. Function composition is associative,
so all states can be computed by a prefix scan that doubles its stride on each pass over the array.
"""

from functools import cache

import numpy as np

from stakewatch.llm.ragged import Ragged, code_points_that

# Character classes. The last whitespace before a non-whitespace character is LEAD if it is U+0020, otherwise BREAK.
LETTER, NUMBER, OTHER, SPACE, LEAD, BREAK, SHORT_QUOTE, LONG_QUOTE = range(8)
# Automaton states. ONE_DUE and TWO_DUE track the letters remaining after the apostrophe of a contraction.
BETWEEN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_LEAD, ONE_DUE, TWO_DUE = (
    range(8)
)
_NUM_CLASSES = _STATES = 8

# Code points with the Unicode White_Space property, and English contraction suffixes.
_WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SHORT_ENDINGS = ("s", "t", "m", "d")
_LONG_ENDINGS = ("re", "ve", "ll")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if char_class == LETTER and state in (ONE_DUE, TWO_DUE):
        return (BETWEEN if state == ONE_DUE else ONE_DUE), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE) and state not in (IN_OTHERS, AFTER_LEAD):
        return (ONE_DUE if char_class == SHORT_QUOTE else TWO_DUE), True
    if char_class in (LEAD, BREAK):
        return (AFTER_LEAD if char_class == LEAD else BETWEEN), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: IN_SPACES}.get(
        char_class, IN_OTHERS
    )
    return next_state, state not in (next_state, AFTER_LEAD)


class _Automaton:
    """Enumerates every transition function that an input can produce and precomputes their composition table."""

    def __init__(self):
        transitions = [
            [_transition(state, char_class) for state in range(_STATES)]
            for char_class in range(_NUM_CLASSES)
        ]
        class_fns = [tuple(state for state, _ in row) for row in transitions]
        # Constant functions come first, so that a constant function's index equals its output state.
        functions = [(state,) * _STATES for state in range(_STATES)]
        functions += [
            class_fn
            for class_fn in dict.fromkeys(class_fns)
            if class_fn not in functions
        ]
        for function in functions:
            compositions = dict.fromkeys(
                tuple(class_fn[state] for state in function) for class_fn in class_fns
            )
            functions += [
                composition
                for composition in compositions
                if composition not in functions
            ]
        function_ids = {function: index for index, function in enumerate(functions)}
        self.size = len(functions)
        self.of_class = np.uint8([function_ids[class_fn] for class_fn in class_fns])
        self.at_start = np.uint8([class_fn[BETWEEN] for class_fn in class_fns])
        self.composed = np.uint8(
            [
                function_ids[tuple(second[s] for s in first)]
                for first in functions
                for second in functions
            ]
        )
        self.starts_piece = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        ).T.ravel()

    def states(self, char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each code point, resetting the automaton at the start of each text."""
        functions = self.of_class.take(char_classes)
        functions[text_starts] = self.at_start[char_classes[text_starts]]
        stride = 1
        while functions.max(initial=0) >= _STATES:
            functions[stride:] = self.composed.take(
                functions[:-stride] * np.uint16(self.size) + functions[stride:]
            )
            stride *= 2
        return functions


_automaton = cache(_Automaton)


@cache
def _build_class_table() -> np.ndarray:
    table = np.uint8(
        np.select(
            [code_points_that("alpha"), code_points_that("numeric")],
            [LETTER, NUMBER],
            OTHER,
        )
    )
    table[_WHITE_SPACE] = SPACE
    return table


def _classify_code_points(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    char_classes = _build_class_table().take(code_points)
    is_space = char_classes == SPACE
    is_run_end = is_space & ~np.append(is_space[1:], True)
    is_run_end[text_offsets[1:] - 1] = False
    run_ends = np.flatnonzero(is_run_end)
    char_classes[run_ends] = np.where(code_points[run_ends] == ord(" "), LEAD, BREAK)
    quotes = np.flatnonzero(code_points == ord("'"))
    text_ends = text_offsets[np.searchsorted(text_offsets, quotes, "right")]
    for char_class, suffixes in (
        (SHORT_QUOTE, _SHORT_ENDINGS),
        (LONG_QUOTE, _LONG_ENDINGS),
    ):
        for suffix in suffixes:
            matches = quotes[quotes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = char_class
    return char_classes


def find_piece_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offset at which each piece starts. Texts must be valid UTF-8, and no piece spans two texts."""
    if not len(texts.values):
        return np.empty(0, np.int64)
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero((texts.values & 0xC0) != 0x80)
    text_offsets = np.unique(np.searchsorted(byte_offsets, texts.starts))
    char_classes = _classify_code_points(code_points, text_offsets)
    automaton = _automaton()
    prev_states = np.roll(automaton.states(char_classes, text_offsets[:-1]), 1)
    prev_states[text_offsets[:-1]] = BETWEEN
    return byte_offsets[
        automaton.starts_piece.take(prev_states * np.uint8(_NUM_CLASSES) + char_classes)
    ]
