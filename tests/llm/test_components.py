"""Test connected components on chains, star graphs and random graphs."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import components
from millrace.llm.components import connected_components, local_connected_components
from tests.llm.support import least_connected
from tests.support.landing import create_df


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_components_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = least_connected(
        range(20), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert dict(enumerate(local_connected_components(20, left, right))) == expected


def test_long_chains_and_stars_converge_in_few_iterations(spark, monkeypatch):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(-150, 150)),
        *pairwise(shuffled),
        *((9000, leaf) for leaf in range(5000, 5300)),
    ]
    degenerate_edges = [
        (7, 7),
        (8000, 8000),
        (None, 3),
        (8001, None),
        edges[0],
        edges[1][::-1],
    ]
    materialized = []
    original_materialize = components.materialize_as_table
    monkeypatch.setattr(
        components,
        "materialize_as_table",
        lambda df: materialized.append(df) or original_materialize(df),
    )

    actual = connected_components(
        create_df(
            spark,
            [{"a": a, "b": b} for a, b in edges + degenerate_edges],
            "a long, b long",
        )
    ).collect()

    expected_components = {
        -150: range(-149, 150),
        1000: range(1001, 1300),
        5000: [*range(5001, 5300), 9000],
    }
    assert sorted(actual) == sorted(
        (node, component_id)
        for component_id, nodes in expected_components.items()
        for node in nodes
    )
    assert len(materialized) // 2 <= 14
