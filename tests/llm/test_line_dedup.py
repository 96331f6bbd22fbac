"""Test that a repeated block is kept only in its first document, regardless of how many documents contain it."""

import time
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.line_dedup import (
    BlockRules,
    find_blocks_to_delete,
    outline,
    remove_repeated_blocks,
    find_repeated_blocks,
)
from millrace.llm.patience import HashedLines, align_lines, find_aligned_blocks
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

RULES = BlockRules()


def make_lines(symbols):
    return HashedLines(list(symbols), [1] * len(symbols))


def line(seed, n_words=8):
    return generate_text(seed, n_words) + " and so it ends here."


def text(*seeds):
    return "\n".join(seed if isinstance(seed, str) else line(seed) for seed in seeds)


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_symbol in left:
        previous = list(lengths)
        for j, right_symbol in enumerate(right, 1):
            lengths[j] = (
                previous[j - 1] + 1
                if left_symbol == right_symbol
                else max(previous[j], lengths[j - 1])
            )
    return lengths[-1]


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_pairs_equal_lines_in_order(left, right):
    matches = align_lines(make_lines(left), make_lines(right))
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(left) & set(right))


@given(
    st.lists(st.integers(0, 30), unique=True), st.lists(st.integers(0, 30), unique=True)
)
def test_unique_lines_are_aligned_optimally(left, right):
    assert len(
        align_lines(make_lines(left), make_lines(right))
    ) == longest_common_subsequence(left, right)


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert list(find_aligned_blocks(make_lines("1xxxU2"), make_lines("3Uxxx4"))) == [
        range(4, 5)
    ]


def test_long_reversed_document_aligns_within_time_limit():
    start_time = time.process_time()
    assert (
        find_blocks_to_delete(
            make_lines(range(50_000)), make_lines(range(50_000)[::-1]), RULES
        )
        == []
    )
    assert time.process_time() - start_time < 20


def test_removes_repeated_blocks_and_preserves_other_lines(spark):
    passage = line(90, 55)
    other_passage = line(91, 55)
    menu = ["Home page", "About our work", "Contact the team"]
    cases = [
        (text(1, 2, "", 3, "Yes.", 4), text(1, 2, "", 3, "Yes.", 4)),
        (text(1, 2, "", 3, "Yes.", 4), ""),
        (text(5, 2, "", 3, "Yes.", 6), text(5, 6)),
        (text(7, "Yes.", 8, f"  {line(4)}\r"), text(7, "Yes.", 8)),
        (
            text(*menu, passage, 9, other_passage),
            text(*menu, passage, 9, other_passage),
        ),
        (text(10, *menu, 11), text(10, 11)),
        (text(other_passage, 12, passage, 13, passage), text(12, 13)),
        *((edge_case, edge_case) for edge_case in EDGE_CASE_TEXTS),
    ]
    rows = documents(input_text for input_text, _ in cases)
    rows += [rows[0], rows[2], document(None, rows[0]["text"])]
    expected_texts = [
        *(expected_text for _, expected_text in cases),
        cases[0][1],
        cases[2][1],
        cases[0][1],
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, rows), "_cut", "lines", "text_hash", "n_lines_removed"
    )

    result = remove_repeated_blocks(docs_df)

    assert result.columns == docs_df.columns
    expected_rows = (
        {"doc_id": row["doc_id"], "text": expected_text}
        for row, expected_text in zip(rows, expected_texts)
    )
    assert_rows_equal(result.select("doc_id", "text"), expected_rows)


def test_frequent_lines_are_removed_with_one_pair_per_document(spark):
    source_texts = [text(*range(1000, 4000), "footer " + line(0))]
    shared_footer_texts = [text(seed, "footer " + line(0)) for seed in range(1, 900)]
    duplicate_texts = [text(5000, 5001)] * 50
    blocks = collect_rows(
        find_repeated_blocks(
            create_docs_df(
                spark, documents(source_texts + shared_footer_texts + duplicate_texts)
            )
        )
    )
    expected = [(doc_id, 0, 1, 1) for doc_id in range(1, 900)] + [
        (doc_id, 900, 0, 1) for doc_id in range(901, 950)
    ]
    assert sorted(tuple(block.values()) for block in blocks) == expected


def deduplicated_texts(spark, texts):
    result = remove_repeated_blocks(create_docs_df(spark, documents(texts)))
    return [
        deduplicated_text
        for _, deduplicated_text in sorted(result.select("doc_id", "text").collect())
    ]


def test_moved_and_repeated_blocks_use_same_size_threshold_as_aligned_blocks(spark):
    a, b, c = (letter * RULES.min_block_bytes for letter in "abc")
    texts = [text(a, b, c), text(1, c, b, a), text(2, c, b, a), text(a, 3, a)]
    assert deduplicated_texts(spark, texts) == [texts[0], text(1), text(2), text(3)]


@pytest.mark.parametrize("n_docs", [16, 17, 1000])
def test_deduplication_is_consistent_across_document_frequencies(spark, n_docs):
    functions = [
        text(f"int answer{n}(void)", "{", f"    return {n};", "}", n, "Yes.", n + 5000)
        for n in range(n_docs)
    ]
    texts = [text(function, "Share this page") for function in functions]
    assert deduplicated_texts(spark, texts) == [texts[0], *functions[1:]]


def size(lines):
    return sum(byte > 127 or chr(byte).isalnum() for byte in "".join(lines).encode())


def brute_force_dedup(texts):
    """Yield each text without the blocks it shares with the first document containing each anchor, rare anchors first."""
    docs = [[line.strip() for line in doc_text.split("\n")] for doc_text in texts]
    hashed_docs = [HashedLines(lines, [size(line) for line in lines]) for lines in docs]
    anchors = [{} for _ in docs]
    docs_by_anchor = defaultdict(list)
    for doc_index, lines in enumerate(docs):
        for start in (
            start for start, first_line in enumerate(lines) if size(first_line)
        ):
            runs = (
                tuple(filter(size, lines[start : end + 1]))
                for end in range(start, len(lines))
            )
            anchor = next(
                (run for run in runs if size(run) >= RULES.min_block_bytes), None
            )
            if anchor and anchors[doc_index].setdefault(anchor, start) == start:
                docs_by_anchor[anchor].append(doc_index)
    for doc_index, doc_text in enumerate(texts):
        removed = set()
        for max_doc_freq in (RULES.rare_docs, len(texts)):
            posting_lists = (
                docs_by_anchor[anchor]
                for anchor, start in anchors[doc_index].items()
                if start not in removed
            )
            for source_index in {
                postings[0]
                for postings in posting_lists
                if len(postings) <= max_doc_freq
            } - {doc_index}:
                removed.update(
                    *find_blocks_to_delete(
                        hashed_docs[doc_index], hashed_docs[source_index], RULES
                    )
                )
        yield "\n".join(
            line
            for line_index, line in enumerate(doc_text.split("\n"))
            if line_index not in removed
        )


def test_job_matches_brute_force_and_leaves_no_repeated_lines(spark, tmp_path):
    rows = sorted(sample_rows("documents"), key=lambda row: row["doc_id"])
    result = collect_rows(
        jobs.deduplicated_lines(
            spark, write_input_tables(tmp_path, documents=rows)
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in result] == list(
        brute_force_dedup([row["text"] for row in rows])
    )
    seen = set()
    for row, output_row in zip(rows, result):
        input_lines, output_lines = row["text"].split("\n"), output_row["text"].split(
            "\n"
        )
        assert [line for line in output_lines if line and line not in seen] == [
            line for line in input_lines if line not in seen
        ]
        assert not [
            line
            for line in output_lines
            if line in seen and size(line) >= RULES.min_block_bytes
        ]
        seen.update(input_lines)
    assert sum(row["n_lines_removed"] for row in result) > len(rows) / 2


def test_short_lines_are_combined_into_anchors():
    *_, anchors = outline(b"aaaa\n\nbbbb\ncccccccc\ndd", min_block_bytes=8)
    assert [first_line for _, first_line in anchors] == [0, 2, 3]
