"""Fuzzy matching of short license notices, with their offsets in the text.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed exactly. A single
Aho-Corasick pass finds the seeds of all notices, and only the few words around each seed are checked with the
`regex` library's fuzzy matching. Texts and notices are normalized to words before comparison: A to Z are
lowercased, and non-alphanumeric ASCII characters are treated as separators.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from millrace.llm.columns import apply_text_udf, with_struct_fields

CHARS_PER_EDIT = 10

# (label, phrase) pairs. Numbers and uppercase words distinguish licenses, so they must match without edits.
NOTICES = (
    ("agpl", "GNU affero general public license"),
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "tous droits réservés"),
    ("apache-2", "apache license version 2"),
    ("apache-2", "apache license 2 0"),
    ("apache-2", "license identifier apache 2"),
    ("bsd", "license identifier BSD"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd", "under the BSD license"),
    ("cc-by", "CC BY 4 0"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "CC BY NC"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "CC BY ND"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-sa", "CC BY SA"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "CC0 1 0"),
    ("gpl", "GNU general public license"),
    ("gpl-2", "GNU general public license version 2"),
    ("gpl-3", "GNU general public license version 3"),
    ("lgpl", "GNU lesser general public license"),
    ("mit", "license identifier MIT"),
    ("mit", "permission is hereby granted free of charge"),
    ("mit", "under the MIT license"),
    ("mpl", "mozilla public license"),
    ("public-domain", "released into the public domain"),
)

_SCAN_SCHEMA = """n_words long, notices array<struct<
    label: string, phrase: string, start: long, end: long, first_word: long, edits: int, score: double>>"""
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Add `n_words` and the `notices` found in each text, ordered by position. Requires no shuffle.

    Each notice has a `label`, a lowercase `phrase`, `start` and `end` offsets (zero-based code points, end
    exclusive), a zero-based `first_word` index, the edit distance `edits`, and a `score` of 1 - edits / phrase
    length. A phrase allows one edit per `chars_per_edit` characters and matches whole words only.

    When matches overlap, the one with the most correct characters is kept, except that an exact match is only
    suppressed by a match of a longer phrase containing its own. Null and empty texts have no words or notices.
    Every row is scanned, including duplicates and rows with a null id.
    """
    return with_struct_fields(
        docs, apply_text_udf(LicenseScanner(notices, chars_per_edit), _SCAN_SCHEMA)
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _NoticeMatcher:
    def __init__(self, label: str, phrase: str, chars_per_edit: int):
        self.label = label
        self.phrase = b" ".join(_split_words(phrase.encode())).decode()
        self.max_edits = len(self.phrase) // chars_per_edit
        self._fixed = {
            word.lower()
            for word in _WORD_PATTERN.findall(phrase)
            if re.fullmatch("[A-Z0-9]+", word)
        }
        if self.max_edits >= len(self.phrase):
            raise ValueError(f"the notice {phrase!r} would match any text")

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into `max_edits + 1` seeds, each paired with the offset of its last character."""
        bounds = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return (
            (self.phrase[start:end], end - 1) for start, end in zip(bounds, bounds[1:])
        )

    @cached_property
    def _patterns(self) -> list:
        literal = regex.escape(self.phrase)
        return [
            regex.compile(f"(?:{literal}){{e<={edits}}}")
            for edits in range(self.max_edits + 1)
        ]

    def edits(self, candidate: str) -> int | None:
        """Return the edit distance from the phrase to `candidate`, or None if it is not an allowed match."""
        if not (
            self._fixed.issubset(candidate.split(" "))
            and self._patterns[-1].fullmatch(candidate)
        ):
            return None
        return next(
            edits
            for edits, pattern in enumerate(self._patterns)
            if pattern.fullmatch(candidate)
        )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: _NoticeMatcher

    def rank(self) -> tuple:
        return (
            self.edits - len(self.notice.phrase),
            self.edits,
            self.start,
            self.end,
            self.notice.label,
        )

    def gives_way_to(self, other: "_Match") -> bool:
        if (
            other.end <= self.start
            or self.end <= other.start
            or other.rank() >= self.rank()
        ):
            return False
        is_contained = other.start <= self.start and self.end <= other.end
        return (
            self.edits > 0 or is_contained and self.notice.phrase in other.notice.phrase
        )


class LicenseScanner:
    """Finds license notices in a single text, normalized so that each word has one space on either side."""

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        chars_per_edit: int = CHARS_PER_EDIT,
    ):
        if not notices:
            raise ValueError("there are no notices to look for")
        self._notices = [
            _NoticeMatcher(label, phrase, chars_per_edit) for label, phrase in notices
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for notice in self._notices:
            for seed, last_offset in notice.seeds():
                automaton.add_word(
                    seed, [*automaton.get(seed, []), (notice, last_offset)]
                )
        automaton.make_automaton()
        return automaton

    def __call__(self, text: bytes) -> tuple[int, list[tuple]]:
        words = _split_words(text)
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = _resolve_overlapping_matches(
            sorted(
                self._matches(normalized), key=lambda match: (match.start, match.rank())
            )
        )
        spans = (
            [
                word.span()
                for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
            ]
            if matches
            else []
        )
        results = []
        first_word, prev_start = -1, 0
        for start, end, edits, notice in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            score = 1 - edits / len(notice.phrase)
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    spans[first_word][0],
                    spans[last_word][1],
                    first_word,
                    edits,
                    score,
                )
            )
        return len(words), results

    def _matches(self, normalized: str) -> Iterator[_Match]:
        """Yield matches around seed hits. Each end lies within `max_edits` of the position implied by the seed."""

        def find_spaces(center: int, radius: int) -> list[int]:
            return [
                i
                for i in range(max(center - radius, 0), center + radius + 1)
                if normalized[i : i + 1] == " "
            ]

        candidates = {
            (notice, pos - last_offset)
            for pos, hits in self._automaton.iter(normalized)
            for notice, last_offset in hits
        }
        windows = {
            (notice, leading_space + 1, end)
            for notice, start in candidates
            for leading_space in find_spaces(start - 1, notice.max_edits)
            for end in find_spaces(start + len(notice.phrase), notice.max_edits)
        }
        for notice, start, end in windows:
            if (edits := notice.edits(normalized[start:end])) is not None:
                yield _Match(start, end, edits, notice)


def _resolve_overlapping_matches(sorted_matches: list[_Match]) -> list[_Match]:
    suppressed = set()
    active: list[_Match] = []
    for match in sorted_matches:
        active = [other for other in active if other.end > match.start]
        suppressed.update(other for other in active if other.gives_way_to(match))
        if any(map(match.gives_way_to, active)):
            suppressed.add(match)
        active.append(match)
    return [match for match in sorted_matches if match not in suppressed]
