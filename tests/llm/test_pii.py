"""Tests for PII detection: validated spans match reference regexes, and a weakly supervised classifier adds more.

All addresses, numbers, names and keys in this module are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs, pii, weak_supervision
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    document,
    documents,
    write_input_tables,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

KEY = "9f2c4e1ab07d6835c1e94b7a20fd58c3a6e1b904"


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def passes_luhn(span):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(span)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 12 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def find_validated_spans(text):
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_job_finds_all_validated_spans_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"a@._-+ (é😀\n0",
        "25",
        "256",
        "1.2.3.4",
        "x@y.zz",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "000000",
    ]
    random_texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    long_texts = [
        "1 " * 30_000,
        "a@" + "b." * 20_000 + "c",
        "é a@b.cd 10.0.0.1 " * 2000,
        "+1" + "(" * 20_000,
    ]
    rows = [
        *sample_rows("documents"),
        *documents([*EDGE_CASE_TEXTS, *random_texts, *long_texts], 10**6),
    ]
    rows += [document(None, "a@b.cd")] * 2
    result = jobs.personal_data(spark, write_input_tables(tmp_path, documents=rows))

    expected, spans_by_doc = [], {}
    for row in rows:
        spans = spans_by_doc[row["doc_id"]] = find_validated_spans(row["text"] or "")
        counts = {
            f"n_{kind}": sum(span.startswith(kind) for span in spans) for kind in RULES
        }
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append({"doc_id": row["doc_id"], **counts, "base_sha256": digest})
    assert_rows_equal(result.drop("spans"), expected)
    for row in collect_rows(result):
        validated_spans = spans_by_doc[row["doc_id"]]
        assert (
            list(filter(set(validated_spans).__contains__, row["spans"].split(",")))
            == validated_spans
        )
    candidates_df = create_docs_df(spark, []).select(
        pii.find_candidate_spans(F.col("text"))
    )
    assert not re.search(
        "Python|Arrow|Pandas", candidates_df._jdf.queryExecution().analyzed().toString()
    )


def test_redacts_spans_detected_by_classifier(spark):
    cases = {
        f'token = "{KEY}" é': 'token = "[SECRET]" é',
        f"commit {KEY}": None,
        "😀 card 4111 1111 1111 1112.": "😀 card [CARD].",
        "order 9111111111111112 and ISBN 978-3-16-148410-1": None,
        "call (212) 555-0147 or write jo [at] example [dot] org": "call [PHONE] or write [EMAIL]",
        "IBAN DE89 3704 0044 0532 0130 00, SSN 123-45-6789": "IBAN [IBAN], SSN [SSN]",
        "Dear Maria Lindqvist, who lives at 12 Maple Street": "Dear [NAME], who lives at [ADDRESS]",
        "Apache License, version 1.2.3.456 of 2024-03-04": None,
        "﻿a@b.cd﻿ 10.0.0.1@host.org 10.0.0.2": "﻿[EMAIL]﻿ [EMAIL] [IP]",
        generate_text(1, 3000): None,
        "": None,
        None: None,
    }
    docs = with_clashing_columns(
        create_docs_df(spark, documents(cases)), "found", "spans", "start"
    )
    text = F.col("text")
    redacted = docs.select(
        "text", pii.redact(text, pii.train_classifier(docs).spans(text))
    )
    assert dict(redacted.collect()) == {
        original: expected or original for original, expected in cases.items()
    }


def test_expectation_maximisation_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.9, 0.65, 0.6, 0.6])
    true_labels = np.where(rng.random(40_000) < 1 / 3, 1, -1)
    is_correct = rng.random((40_000, 5)) < reliabilities
    has_vote = rng.random((40_000, 5)) < 0.8
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_vote

    estimate = weak_supervision.estimate_reliabilities(
        *np.unique(votes[:30_000], axis=0, return_counts=True)
    )

    assert estimate == pytest.approx(reliabilities, abs=0.02)
    held_out = votes[30_000:]
    labels = true_labels[30_000:] > 0
    model_accuracy = np.mean(
        (weak_supervision.compute_posteriors(held_out, estimate) > 0.5) == labels
    )
    assert model_accuracy > np.mean((held_out.sum(axis=1) > 0) == labels) + 0.04


def test_logistic_regression_recovers_coefficients():
    features = np.random.default_rng(0).normal(size=(200, 3))
    targets = weak_supervision.sigmoid(features @ [1.5, -1, 0])
    coefficients = weak_supervision.fit_logistic(
        features, targets, np.full(200, 100), np.zeros(3)
    )
    assert coefficients == pytest.approx([1.5, -1, 0], abs=0.01)


def test_spans_with_same_start_are_ordered_by_kind_across_detectors(spark):
    docs = create_docs_df(spark, documents(["mail 4111111111111111[at]example.com"]))
    assert [span.kind for span in pii.detect_pii(docs).first().spans][:2] == [
        "email",
        "card",
    ]
