r"""Split texts into pre-tokens (pieces) for byte-level BPE, using array operations instead of a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
A small finite-state machine over character classes finds where they start. Each character maps to a state transition
function. Function composition is associative, so all states can be computed with a prefix scan of logarithmic depth.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortweave.llm.batches import binary_array

# Contraction suffixes that can follow an apostrophe, and the code points with the Unicode White_Space property.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Character classes. The last four need lookahead: an apostrophe before a one- or two-letter contraction suffix,
# and a space (U+0020) or other whitespace character before a non-whitespace character.
(
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    SHORT_APOSTROPHE,
    LONG_APOSTROPHE,
    LAST_BLANK,
    LAST_SPACE,
) = CLASSES = range(8)
# States. The first four mean "in a run of that class"; the last two count the letters remaining in a contraction.
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_SPACES,
    BETWEEN,
    AFTER_BLANK,
    ONE_MORE,
    TWO_MORE,
) = STATES = range(8)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of ``char_class``, and whether that character starts a new piece."""
    if state in (ONE_MORE, TWO_MORE) and char_class == LETTER:
        return BETWEEN if state == ONE_MORE else ONE_MORE, False
    if char_class in (LAST_BLANK, LAST_SPACE):
        return AFTER_BLANK if char_class == LAST_BLANK else BETWEEN, True
    if char_class in (SHORT_APOSTROPHE, LONG_APOSTROPHE):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return ONE_MORE if char_class == SHORT_APOSTROPHE else TWO_MORE, True
    return char_class, state not in (char_class, AFTER_BLANK)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(data, np.append(_character_starts(data), len(data))).cast(
        pa.string()
    )
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    table[list(WHITE_SPACE)] = SPACE
    return table


@dataclass(frozen=True)
class Pretokenizer:
    """Lookup tables for the prefix scan. Transition ids start with one per character class, followed by end-of-text."""

    classes: np.ndarray
    compositions: np.ndarray
    outcomes: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Pretokenizer:
        """Compute the closure of the transition functions under composition and build the lookup tables."""
        transitions = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ] + [(BETWEEN,) * len(STATES)]
        base_transitions = tuple(transitions)

        def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(second[state] for state in first)

        for transition in transitions:
            transitions += sorted(
                {compose(transition, base) for base in base_transitions}.difference(
                    transitions
                )
            )
        transition_ids = {
            transition: transition_id
            for transition_id, transition in enumerate(transitions)
        }
        compositions = np.zeros((256, 256), np.uint8)
        for transition_id, first in enumerate(transitions):
            compositions[transition_id, : len(transitions)] = [
                transition_ids[compose(first, second)] for second in transitions
            ]
        final_states = np.array(
            [transition[BETWEEN] for transition in transitions], np.uint8
        )
        starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )
        return cls(_build_char_class_table(), compositions, final_states, starts_piece)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.compositions.take(first.astype(np.uint16) << 8 | second)

    def scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix of ``transitions``: combine adjacent pairs, scan them recursively, then fill in the rest."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self.scan(self._compose(transitions[:-1:2], transitions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _classify(self, code_points: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
        char_classes = self.classes.take(code_points)
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_text_end[:-1]
        )
        char_classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction):
                matches = matches[~is_text_end[matches + offset]]
                matches = matches[code_points[matches + offset + 1] == ord(letter)]
            char_classes[matches] = (
                SHORT_APOSTROPHE if len(contraction) == 1 else LONG_APOSTROPHE
            )
        return char_classes

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries in concatenated UTF-8 texts delimited by ``offsets``."""
        if not len(data):
            return np.zeros(1, np.int64)
        char_offsets = _character_starts(data)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_text_end = np.zeros(len(code_points), bool)
        is_text_end[np.searchsorted(char_offsets, offsets[offsets > 0]) - 1] = True
        char_classes = self._classify(code_points, is_text_end)
        next_states = self.outcomes.take(
            self.scan(np.where(is_text_end, np.uint8(len(CLASSES)), char_classes))
        )
        prev_states = np.roll(next_states, 1)
        return np.append(
            char_offsets[
                self.starts_piece.take(prev_states * len(CLASSES) + char_classes)
            ],
            len(data),
        )
