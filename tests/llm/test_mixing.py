"""Tests for hierarchical token budget allocation and deterministic per-leaf sampling across epochs."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import corpus, jobs
from millrace.llm.budget import Branch, allocate_budget
from millrace.llm.columns import word_count
from millrace.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    document,
    write_input_tables,
    sample_rows,
    with_clashing_columns,
)
from tests.support.compare import counts, collect_rows

TREE = Branch.from_config(
    {"a": [1, {"x": 1, "y": 3}], "b": [1, {"x": 1, "y": 1, "z": 0}]}
)
LEAVES = [branch.path for branch in TREE.walk() if not branch.children]


@pytest.mark.parametrize(
    "supply, expected",
    [
        ([999, 999, 999, 999, 999], [100, 300, 200, 200, 0]),
        ([999, 50, 999, 999, 999], [350, 50, 200, 200, 0]),
        ([150, 50, 999, 999, 999], [150, 50, 300, 300, 0]),
        ([150, 50, 100, 999, 999], [150, 50, 100, 500, 0]),
        ([1, 2, 3, 0, 999], [1, 2, 3, 0, 0]),
    ],
    ids=["plenty", "sibling helps", "cousins help", "both", "too little"],
)
def test_shortfall_is_reallocated_to_siblings_first(supply, expected):
    assert allocate_budget(TREE, 800, dict(zip(LEAVES, supply))) == dict(
        zip(LEAVES, expected)
    )


@given(st.integers(0, 300), st.lists(st.integers(0, 100), min_size=5, max_size=5))
def test_no_token_is_lost_to_rounding(budget, token_counts):
    supply = dict(zip(LEAVES, token_counts))
    allocation = allocate_budget(TREE, budget, supply)
    assert sum(allocation.values()) == min(budget, sum(token_counts[:4]))
    assert all(0 <= allocation[leaf] <= supply[leaf] for leaf in LEAVES)


def test_mix_selects_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(0)
    strata = (
        [("en", "hot")] * 300
        + [("en", "small")] * 20
        + [("de", None), (None, "hot"), ("en", "unlisted")] * 30
    )
    rows = [
        document(n, "w " * rng.randint(0, 9), *stratum)
        for n, stratum in enumerate(strata)
    ]
    config = MixConfig(
        {"en": [3, {"hot": 1, "small": 1}], "*": 2},
        budget_tokens=1500,
        max_epochs=3,
        seed=7,
    )
    docs = create_docs_df(spark, rows)
    levels = [F.col("lang"), F.col("source")]
    plan = plan_mix(docs, config, levels, word_count(F.col("text")))
    assert sum(quota.allotted for quota in plan.values()) == 1500
    assert {path: quota.epochs for path, quota in plan.items()} == {
        ("en", "hot"): 0,
        ("en", "small"): 3,
        ("*",): 2,
    }

    ordered_df = docs.selectExpr("*", "explode(array(0L, 1L, 2L)) AS epoch").orderBy(
        "epoch", F.expr("xxhash64(7L, epoch, doc_id)")
    )
    tokens_by_leaf, expected = defaultdict(int), []
    for row in ordered_df.collect():
        leaf = ("en", row.source) if row.lang == "en" else ("*",)
        if leaf in plan and (
            tokens_by_leaf[leaf] < plan[leaf].allotted or row.epoch < plan[leaf].epochs
        ):
            tokens_by_leaf[leaf] += len(row.text.split())
            expected.append((row.doc_id, row.epoch))
    input_df = with_clashing_columns(
        docs.repartition(5), "leaf", "tokens", "epoch", "order_key"
    )
    mixed_df = mix_documents(input_df, config, levels, word_count(F.col("text")))
    assert mixed_df.columns == input_df.columns
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_full_epoch_includes_edge_case_and_duplicate_rows(spark):
    rows = [
        document(doc_id, text, None, None)
        for doc_id in (1, 1, None)
        for text in EDGE_CASE_TEXTS
    ]
    config = MixConfig({"*": 1}, budget_share=2, max_epochs=2)
    mixed_df = mix_documents(
        create_docs_df(spark, rows),
        config,
        [F.col("source")],
        word_count(F.col("text")),
    )
    assert counts(mixed_df, "epoch") == {0: len(rows), 1: len(rows)}


def test_job_matches_domain_weights(spark, tmp_path):
    rows = [
        row | {"text": " ".join(row["text"].split()[:20])}
        for row in sample_rows("documents")
    ]
    by_domain = Counter()
    for row in collect_rows(
        jobs.source_mix(spark, write_input_tables(tmp_path, documents=rows))
    ):
        by_domain[row["domain"]] += row["n_tokens"]
    shares = {
        domain: tokens / by_domain.total() for domain, tokens in by_domain.items()
    }
    assert shares == pytest.approx(
        {domain: weight for domain, (weight, _) in corpus.DOMAINS.items()}, abs=0.015
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_tied_at_cutoff_are_all_selected(spark, doc_id):
    docs = create_docs_df(spark, [document(doc_id, text) for text in "abc"])
    assert (
        mix_documents(
            docs, MixConfig({"*": 1}, budget_tokens=1), [F.col("lang")], F.lit(10)
        ).count()
        == 3
    )
