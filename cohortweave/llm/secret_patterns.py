"""Secret detection regexes: rules whose matches are always reported, and broader patterns that yield candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEARNED = "learned"


@dataclass(frozen=True)
class Pattern:
    """Extracts the last group of each leftmost, non-overlapping match, subject to ``min_length`` and ``must_hold``."""

    kind: str
    expression: str
    min_length: int
    must_hold: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start and end of each extracted value and the start of its full match, in code points."""
        regex = re.compile(self.expression, re.ASCII)
        required_regex = re.compile(self.must_hold)
        for match in regex.finditer(text):
            if len(
                value := match[regex.groups]
            ) >= self.min_length and required_regex.search(value):
                yield *match.span(regex.groups), match.start()


# An assigned value, an access key id and a long hex string. Matches at the same position are listed in this order.
RULES = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 20),
    Pattern("hex", r"[0-9a-f]{24,}", 24),
)
# A long string that is not a plain word, a value after a secret keyword, the password in a URL, the value of a
# command-line option containing a keyword, the password after a user option, and the content of a keyword-named tag.
_SECRET_KEYWORD_REGEX = "(?:pass|pwd|key|auth|credential|secret|token)"
CANDIDATE_PATTERNS = (
    Pattern(
        LEARNED,
        r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}",
        16,
        "[0-9]|[a-z][A-Z]",
    ),
    Pattern(
        LEARNED,
        rf"""(?i)(?:{_SECRET_KEYWORD_REGEX}\w{{0,16}}["']?(?:[ \t]*(?::=|=>|[:=])|\x20is\x20)"""
        r"""|bearer\x20|basic\x20)[ \t]*["']?([^\s"',;]*[^\s"',;.])""",
        6,
    ),
    Pattern(LEARNED, r"://[^\s/:@]+:([^\s/@]+)@", 4),
    Pattern(
        LEARNED,
        rf"""(?i)--[\w-]{{0,24}}{_SECRET_KEYWORD_REGEX}\w{{0,16}}\x20+["']?([^\s"',;-][^\s"',;]*[^\s"',;.])""",
        6,
    ),
    Pattern(
        LEARNED,
        r"""\s(?:-u|--user)[\x20=]+["']?[^\s:"']{1,64}:([^\s"',;]*[^\s"',;.])""",
        4,
    ),
    Pattern(
        LEARNED,
        rf"(?i)<[\w:-]{{0,24}}{_SECRET_KEYWORD_REGEX}[\w-]{{0,16}}>([^\s<>]+)</",
        6,
    ),
)


@dataclass(frozen=True)
class Candidate:
    """A span of the text in row ``row``, matched by a rule or, if its kind is ``LEARNED``, by a candidate pattern.

    ``match_start`` is the start of a rule's full match, which for an assignment is the start of the key name.
    """

    row: int
    start: int
    end: int
    kind: str
    match_start: int


def _iter_matches(
    texts: pa.Array, text_list: list[str], patterns: Sequence[Pattern]
) -> Iterator[Candidate]:
    """Prefilter texts with Arrow's linear-time regex engine, then find match positions only in those that match."""
    for pattern in patterns:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern.expression)
        ).tolist():
            for start, end, match_start in pattern.spans(text_list[row]):
                yield Candidate(
                    row,
                    start,
                    end,
                    pattern.kind,
                    start if pattern.kind == LEARNED else match_start,
                )


def find_candidates(texts: pa.Array, text_list: list[str]) -> list[Candidate]:
    """Return all rule matches and distinct candidate matches in ``texts``; ``text_list`` is the same data as a list.

    Results are sorted by row and start. Ties list rule matches first, then candidates from longest to shortest.
    """
    candidates = sorted(
        set(_iter_matches(texts, text_list, CANDIDATE_PATTERNS)),
        key=lambda match: -match.end,
    )
    return sorted(
        [*_iter_matches(texts, text_list, RULES), *candidates],
        key=lambda match: (match.row, match.start),
    )
