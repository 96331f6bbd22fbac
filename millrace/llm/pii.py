"""PII detection and redaction with weak supervision, using only Spark SQL functions.

Labelers vote on every candidate span. Spark counts the distinct vote and feature patterns across the corpus
(at most 3^labelers * 2^features per finder). Expectation-maximisation on those counts estimates each labeler's
reliability and assigns a label to each pattern. A logistic classifier is then trained on these labels. It also
uses the span's kind and surface features, so it can resolve candidates with close votes. Inference runs as a
column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import weak_supervision
from millrace.llm.columns import evaluate_once, running
from millrace.llm.pii_labelers import (
    FINDERS,
    LABELERS,
    SPAN_FEATURES,
    find_candidate_spans,
)
from millrace.session import materialize_as_table

# Cap on the total training weight per finder. A higher cap would let surface features override clear votes.
_EVIDENCE_PER_FINDER = 10
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier. `coefficients` holds finder intercepts, vote weights and feature weights, in order."""

    reliabilities: dict[str, float]
    coefficients: tuple[float, ...]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, as described in `detect_pii`. Also works on streaming DataFrames."""
        return self.accept(find_candidate_spans(text))

    def accept(self, candidates: Column) -> Column:
        intercepts = F.lit(list(self.coefficients[: len(FINDERS)]))
        weights = F.lit(list(self.coefficients[len(FINDERS) :]))
        kinds = F.lit([finder.kind for finder in FINDERS])

        def score_candidate(candidate: Column) -> Column:
            terms = F.zip_with(
                F.concat(candidate.votes, candidate.traits),
                weights,
                lambda value, weight: value * weight,
            )
            logit = F.aggregate(
                terms, intercepts[candidate.finder], lambda acc, term: acc + term
            )
            return F.struct(
                kinds[candidate.finder].alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "certain")),
                (1 / (1 + F.exp(-logit))).alias("probability"),
            )

        return F.filter(
            F.transform(candidates, score_candidate),
            lambda span: span.certain | (span.probability > 0.5),
        )


def detect_pii(docs: DataFrame) -> DataFrame:
    """Train a classifier on `docs` and return each row's `doc_id` and PII `spans`, scanning the texts once.

    Each span has a `kind`, `start` and `end` (zero-based code point offsets, end exclusive) and the classifier's
    `probability`. Spans are sorted by start, then kind; different kinds may overlap. Email addresses are marked
    `certain` and always returned, as are IP addresses, card numbers and international phone numbers that pass
    validation.

    Null and empty texts have no spans. Every row is scanned, including duplicates and rows with a null id.
    """
    candidates_df = materialize_as_table(
        docs.select("doc_id", find_candidate_spans(F.col("text")).alias("found"))
    )
    return candidates_df.select(
        "doc_id", _fit_classifier(candidates_df).accept(F.col("found")).alias("spans")
    )


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on all candidate spans in `docs`. Falls back to a plain weighted vote if there are none."""
    return _fit_classifier(
        docs.select(find_candidate_spans(F.col("text")).alias("found"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans are merged."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width (four bytes per character), so slicing does not scan from the start of the text.
        return F.decode(
            F.concat(
                F.lit(_UTF32_BOM), F.substring(utf32, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def replace_spans(pii_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_utf32(utf32, max_ends[i], span.start),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )
            return F.when(span.start >= max_ends[i], segment)

        tail = slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(pii_spans, build_segment), ""), tail)

    def apply_redaction(pii_spans: Column) -> Column:
        max_ends = running(F.array_prepend(pii_spans.end, 0), F.greatest)
        result = evaluate_once(
            F.encode(text, "UTF-32"),
            lambda utf32: evaluate_once(
                max_ends, lambda ends: replace_spans(pii_spans, utf32, ends)
            ),
        )
        return F.when(F.size(pii_spans) > 0, result).otherwise(text)

    return evaluate_once(spans, apply_redaction)


def _fit_classifier(candidates_df: DataFrame) -> SpanClassifier:
    exploded_df = candidates_df.select(F.inline_outer("found")).dropna()
    patterns = sorted(
        exploded_df.groupBy("finder", "votes", "traits").count().collect()
    )
    finder_one_hot = np.eye(len(FINDERS))[[pattern.finder for pattern in patterns]]
    votes = np.array([pattern.votes for pattern in patterns], float).reshape(
        -1, len(LABELERS)
    )
    features = np.array([pattern.traits for pattern in patterns], float).reshape(
        -1, len(SPAN_FEATURES)
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)

    reliabilities = weak_supervision.estimate_reliabilities(votes, counts)
    posteriors = weak_supervision.compute_posteriors(votes, reliabilities)
    # Log-scale the counts so that a heavily duplicated document cannot dominate training.
    sample_weights = np.log1p(counts) * np.abs(2 * posteriors - 1)
    sample_weights /= np.maximum(
        finder_one_hot @ (sample_weights @ finder_one_hot) / _EVIDENCE_PER_FINDER, 1
    )
    intercepts = np.full(len(FINDERS), np.log(weak_supervision.PRIOR_ODDS))
    prior_coefficients = np.concatenate(
        [
            intercepts,
            weak_supervision.compute_vote_weights(reliabilities),
            np.zeros(len(SPAN_FEATURES)),
        ]
    )
    coefficients = weak_supervision.fit_logistic(
        np.hstack([finder_one_hot, votes, features]),
        posteriors > 0.5,
        sample_weights,
        prior_coefficients,
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(coefficients.tolist())
    )
