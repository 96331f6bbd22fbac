"""Test that seed-based matching finds every license notice that an exhaustive edit-distance search would find."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.licenses import LicenseScanner, scan_licenses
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

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASE = "permission is hereby granted free"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, len(PHRASE)), st.integers(0, 1), st.text("ex ", max_size=1)
        ),
        max_size=5,
    )
)
def test_min_edit_distance_matches_brute_force(mutations):
    text = PHRASE
    for position, n_deleted, inserted in mutations:
        text = text[:position] + inserted + text[position + n_deleted :]
    words = f"some {text} of it".split()
    ngrams = (
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    min_distance = min(edit_distance(PHRASE, ngram) for ngram in ngrams)
    _, notices = LicenseScanner([("mit", PHRASE)])(" ".join(words).encode())
    assert [edits for *_, edits, _ in notices] == (
        [min_distance] if min_distance <= 3 else []
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀é (Under  the\nMIT-Licence).", [("mit", "Under  the\nMIT-Licence", 1)]),
        (
            "GNU Generl Public License, version 3",
            [("gpl-3", "GNU Generl Public License, version 3", 1)],
        ),
        (
            "GNU General Public License, version 9",
            [("gpl", "GNU General Public License", 0)],
        ),
        (
            "Creative Commons Attribution-ShareAlike",
            [("cc-by-sa", "Creative Commons Attribution-ShareAlike", 0)],
        ),
        (
            "CC BY-NC, CC BY-ND",
            [("cc-by-nc", "CC BY-NC", 0), ("cc-by-nd", "CC BY-ND", 0)],
        ),
        ("under the old license; Apache License, Version 1; acc by nc", []),
    ],
)
def test_scanner_returns_correct_spans_and_distinguishes_similar_licenses(
    text, expected
):
    _, notices = LicenseScanner()(text.encode())
    assert [
        (label, text[start:end], edits) for label, _, start, end, _, edits, _ in notices
    ] == expected


def test_job_finds_all_exact_matches(spark, tmp_path):
    notice_texts = [
        "CC BY-NC cc_by_nc. Apache License, Version 2.0 under the MIT license under the mit license",
        "thunder the mit license, apache license version 22, cc by ncé",
        "SPDX-License-Identifier: Apache License Version 2 under the MIT License-Identifier: MIT",
        generate_text(1, 20_000) + " cc by nc" * 500,
    ]
    rows = [
        *sample_rows("documents"),
        *documents([*EDGE_CASE_TEXTS, *notice_texts], -30),
        *[document(None, notice_texts[0])] * 2,
    ]
    result = jobs.license_notices(spark, write_input_tables(tmp_path, documents=rows))
    expected = []
    for row in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), row["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
        matches = {
            pos: label
            for tokens, label in phrases
            for pos in range(len(words))
            if words[pos : pos + len(tokens)] == tokens
        }
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(words),
                "n_base": len(matches),
                "first_word": min(matches, default=None),
                "last_word": max(matches, default=None),
                "base_labels": ",".join(sorted(set(matches.values()))),
            }
        )
    assert_rows_equal(result.select(*expected[0]), expected)
    for row in collect_rows(result):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = with_clashing_columns(
        create_docs_df(spark, documents(["All rights reservd"])), "notices", "label"
    )
    (row,) = collect_rows(scan_licenses(docs_df))
    assert (row["label"], [notice["label"] for notice in row["notices"]]) == (
        "extra",
        ["all-rights-reserved"],
    )
