"""Document quality filtering by comparing character and common-word distributions with language profiles.

A language's reference profile consists of a character class histogram and a common-word histogram, computed over
the plain prose in a corpus. Each document is compared with the nearest profile by Jensen-Shannon distance, so a
missing or incorrect language label is not penalised. A label needs many documents to get a profile; otherwise
low-quality text could define its own. Histograms of short texts are noisy, so very short texts are rejected
outright, and the thresholds for the rest are relaxed to allow for the expected sampling error.
"""

import json
import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import apply_text_udf, unique_column_name, with_struct_fields
from millrace.session import materialize_as_table

CHARACTER_CLASSES = (
    "small_letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "emphasis",
    "symbol",
)
NUM_COMMON_WORDS = 32
MAX_COMMON_WORD_LENGTH = 5
MIN_REFERENCE_DOCS = 20
REFERENCES_PER_PASS = 4096

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = "\"'(),-.:;"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    f"{_PUNCTUATION}!?".encode(), b" " * (len(_PUNCTUATION) + 2)
)
# Texts that exceed any of these character class ratios are not plain prose and are excluded from the profiles.
_MAX_PROSE_RATIOS = {"capital": 0.25, "digit": 0.2, "emphasis": 0.05, "symbol": 0.03}
_MAX_BUFFERED_WORDS = 200_000
_QUALITY_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, nearest_lang string, char_distance double, word_distance double"""


class TextStats(NamedTuple):
    """Per-document text statistics. Words are delimited by ASCII whitespace.

    `word_chars` counts the code points in words, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines` the
    non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered by a repeated trigram.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class QualityThresholds:
    """Length and repetition thresholds, and the maximum distances (0 to 1) before adjusting for sample size."""

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.18
    word_distance: float = 0.33

    def failed_guard(self, stats: TextStats) -> str | None:
        if stats.n_words < max(self.min_words, 1):
            return "too_short"
        return (
            "repetitive"
            if 100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
            else None
        )


@dataclass(frozen=True)
class LanguageProfile:
    """Reference counts for one language: `CHARACTER_CLASSES`, common words and total words."""

    lang: str
    classes: tuple[int, ...]
    common_words: dict[str, int]
    n_words: int


def evaluate_quality(
    docs: DataFrame,
    profiles_df: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
    profiles_per_pass: int = REFERENCES_PER_PASS,
) -> DataFrame:
    """Add `TextStats` and quality result columns to `docs`. By default, profiles are fitted on `docs` per `lang`.

    `base_failed` marks texts that are too short or too repetitive. The rest get `nearest_lang`, `char_distance`
    and `word_distance`. `reason` names the first failed check, and `kept` is true if all checks passed. Profiles
    are serialised with the tasks, `profiles_per_pass` at a time; more profiles require extra passes but give the
    same results.

    Null and empty texts count as too short. With no profiles, only the length and repetition checks apply. Every
    row is evaluated, including duplicates and rows with a null id. Ties between profiles go to the smallest `lang`.
    A task needs memory of about 30 times the size of its longest text.
    """
    profiles_df = (
        fit_language_profiles(docs, thresholds) if profiles_df is None else profiles_df
    )
    profile_iter = (
        _parse_language_profile(row.profile)
        for row in profiles_df.orderBy("lang").toLocalIterator()
    )
    result = apply_text_udf(
        _QualityEvaluator(list(islice(profile_iter, profiles_per_pass)), thresholds),
        _QUALITY_RESULT_SCHEMA,
    )
    temp_col = unique_column_name(docs, "_so_far")
    while profile_batch := list(islice(profile_iter, profiles_per_pass)):
        docs = materialize_as_table(docs.withColumn(temp_col, result))
        best = F.col(temp_col)
        candidate = apply_text_udf(
            _QualityEvaluator(profile_batch, thresholds), _QUALITY_RESULT_SCHEMA
        )
        is_nearer = (
            candidate.char_distance + candidate.word_distance
            < best.char_distance + best.word_distance
        )
        result = F.when(is_nearer, candidate).otherwise(best)
    return with_struct_fields(docs, result).drop(temp_col)


def fit_language_profiles(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the `lang` and JSON `profile` of each language with enough data in `docs`.

    Uses every labelled plain-prose document that passes the length and repetition checks. A language needs
    `MIN_REFERENCE_DOCS` distinct texts, each accounting for less than half of its words. Common words are the
    `NUM_COMMON_WORDS` most frequent words of up to `MAX_COMMON_WORD_LENGTH` characters, ignoring case and
    punctuation. Ties are broken lexicographically.
    """
    texts_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    ).dropna()
    partial_counts_df = texts_df.mapInArrow(
        _ProfileAccumulator(thresholds), "lang string, kind string, item string, n long"
    )
    frequency_window = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    entries = F.map_from_entries(F.collect_list(F.struct("item", "n")))
    total = F.when(F.col("kind") == "text", F.max("n")).otherwise(F.sum("n"))
    profiles_df = (
        materialize_as_table(
            partial_counts_df.groupBy("lang", "kind", "item").agg(total.alias("n"))
        )
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= NUM_COMMON_WORDS)
        .groupBy("lang", "kind")
        .agg(entries.alias("entries"))
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "entries"))).alias(
                "kinds"
            )
        )
    )
    n_words = F.col("kinds")["total"]["words"]
    top_text_lengths = F.map_values(F.col("kinds")["text"])
    supported_df = profiles_df.filter(
        (F.size(top_text_lengths) >= MIN_REFERENCE_DOCS)
        & (2 * F.array_max(top_text_lengths) < n_words)
    )
    return materialize_as_table(
        supported_df.select(
            "lang", F.to_json(F.struct("lang", "kinds")).alias("profile")
        )
    )


def _parse_language_profile(profile_json: str) -> LanguageProfile:
    fields = json.loads(profile_json)
    counts_by_kind = fields["kinds"]
    return LanguageProfile(
        fields["lang"],
        tuple(counts_by_kind["class"][name] for name in CHARACTER_CLASSES),
        dict(sorted(counts_by_kind.get("word", {}).items())),
        counts_by_kind["total"]["words"],
    )


def compute_text_stats(text: bytes) -> TextStats:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(
                map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams)
            )
            > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return TextStats(
        len(words),
        len(text.decode(errors="replace")) - (len(text) - sum(map(len, words))),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        int(n_repeat_words),
    )


def jensen_shannon_distance(counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between histograms along the last axis."""
    p, q = (
        histogram / np.maximum(histogram.sum(axis=-1, keepdims=True), 1)
        for histogram in (counts, other_counts)
    )
    return np.sqrt(
        np.clip(_entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2, 0, 1)
    )


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(probabilities * np.log2(np.maximum(probabilities, 1e-300))).sum(axis=-1)


def _adjust_threshold_for_sample_size(threshold: float, counts: np.ndarray) -> float:
    """Relax the threshold by twice the expected divergence of a sample of this size from its source distribution."""
    expected_divergence = (len(counts) - 1) / (8 * math.log(2) * max(counts.sum(), 1))
    return math.sqrt(threshold**2 + 2 * expected_divergence)


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capital" if category in ("Lu", "Lt") else "small_letter"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "line_break" if character == "\n" else "space"
    if character in "!?¡¿":
        return "emphasis"
    return (
        "punctuation"
        if character in _PUNCTUATION or category[0] == "P" and not character.isascii()
        else "symbol"
    )


class _TextProfiler:
    @cached_property
    def _classes(self) -> np.ndarray:
        """Class lookup table for the Basic Multilingual Plane. Higher code points clip to its last entry, a symbol."""
        return np.array(
            [
                CHARACTER_CLASSES.index(_classify_character(chr(code)))
                for code in range(0x10000)
            ],
            np.uint8,
        )

    def profile(self, data: bytes) -> tuple[np.ndarray, list[bytes]]:
        """Return the text's character class counts and its words, lowercased and stripped of punctuation."""
        text = data.decode(errors="replace")
        class_ids = self._classes.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
        return np.bincount(class_ids, minlength=len(CHARACTER_CLASSES)), words


class _ProfileAccumulator(_TextProfiler):
    """Pre-aggregates plain-prose counts by language, so that each task emits a given word roughly once."""

    def __init__(self, thresholds: QualityThresholds):
        self._limits = thresholds
        self._prose_shares = np.array(
            [_MAX_PROSE_RATIOS.get(name, 1) for name in CHARACTER_CLASSES]
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_by_lang = defaultdict(int)
        words_by_lang = defaultdict(Counter)
        text_rows = []
        buffer_size = 0
        for lang, class_counts, words in self._prose(batches):
            classes_by_lang[lang] += class_counts
            text_rows.append(
                (lang, "text", xxhash.xxh3_64_hexdigest(b" ".join(words)), len(words))
            )
            buffer_size -= len(words_by_lang[lang])
            words_by_lang[lang].update(words)
            buffer_size += len(words_by_lang[lang]) + 1
            if buffer_size > _MAX_BUFFERED_WORDS:
                yield self._rows(classes_by_lang, words_by_lang, text_rows)
                classes_by_lang = defaultdict(int)
                words_by_lang = defaultdict(Counter)
                text_rows = []
                buffer_size = 0
        yield self._rows(classes_by_lang, words_by_lang, text_rows)

    def _prose(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
        for batch in batches:
            for lang, text_scalar in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text_scalar.as_py()
                class_counts, words = self.profile(text)
                is_prose = (
                    class_counts <= self._prose_shares * class_counts.sum()
                ).all()
                if (
                    is_prose
                    and words
                    and not self._limits.failed_guard(compute_text_stats(text))
                ):
                    yield lang, class_counts, words

    @staticmethod
    def _rows(
        classes_by_lang: dict, words_by_lang: dict, text_rows: list[tuple]
    ) -> pa.RecordBatch:
        rows = list(text_rows)
        for lang, word_counts in words_by_lang.items():
            rows.append((lang, "total", "words", word_counts.total()))
            rows += [
                (lang, "class", name, n)
                for name, n in zip(CHARACTER_CLASSES, classes_by_lang[lang].tolist())
            ]
            decoded_counts = zip(map(bytes.decode, word_counts), word_counts.values())
            rows += [
                (lang, "word", word, n)
                for word, n in decoded_counts
                if len(word) <= MAX_COMMON_WORD_LENGTH
            ]
        fields = [
            ("lang", pa.string()),
            ("kind", pa.string()),
            ("item", pa.string()),
            ("n", pa.int64()),
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


class _Match(NamedTuple):
    lang: str
    char_distance: float
    word_distance: float
    words: np.ndarray


class _LanguageMatcher:
    def __init__(self, profiles: Sequence[LanguageProfile]):
        self._references = profiles
        # One row per language: its common words, empty-string padding (never matches), then a bin for all other words.
        width = NUM_COMMON_WORDS + 1
        rows = [[*profile.common_words, *[""] * width][:width] for profile in profiles]
        self._vocabulary = [word.encode() for row in rows for word in row]
        self._word_counts = np.zeros((len(profiles), width), np.int64)
        for counts, profile in zip(self._word_counts, profiles):
            counts[: len(profile.common_words)] = list(profile.common_words.values())
            counts[-1] = profile.n_words - counts.sum()
        self._class_counts = np.array([profile.classes for profile in profiles])

    def nearest(self, class_counts: np.ndarray, word_counts: Counter) -> _Match:
        word_histograms = np.array(
            [word_counts.get(word, 0) for word in self._vocabulary]
        ).reshape(self._word_counts.shape)
        word_histograms[:, -1] = word_counts.total() - word_histograms.sum(axis=1)
        char_distances = jensen_shannon_distance(class_counts, self._class_counts)
        word_distances = jensen_shannon_distance(word_histograms, self._word_counts)
        best_index = np.argmin(char_distances + word_distances)
        profile = self._references[best_index]
        unpadded = np.delete(
            word_histograms[best_index], slice(len(profile.common_words), -1)
        )
        return _Match(
            profile.lang,
            char_distances[best_index],
            word_distances[best_index],
            unpadded,
        )


class _QualityEvaluator(_TextProfiler):
    def __init__(
        self, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
    ):
        self._candidates = _LanguageMatcher(profiles) if profiles else None
        self._limits = thresholds

    def __call__(self, text: bytes) -> tuple:
        stats = compute_text_stats(text)
        if (
            failed_check := self._limits.failed_guard(stats)
        ) or self._candidates is None:
            return (
                *stats,
                failed_check is not None,
                failed_check is None,
                failed_check,
                None,
                None,
                None,
            )
        class_counts, words = self.profile(text)
        nearest = self._candidates.nearest(class_counts, Counter(words))
        reason = None
        if nearest.char_distance > _adjust_threshold_for_sample_size(
            self._limits.char_distance, class_counts
        ):
            reason = "unusual_characters"
        elif nearest.word_distance > _adjust_threshold_for_sample_size(
            self._limits.word_distance, nearest.words
        ):
            reason = "unusual_words"
        return (
            *stats,
            False,
            reason is None,
            reason,
            nearest.lang,
            nearest.char_distance,
            nearest.word_distance,
        )
