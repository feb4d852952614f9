"""Test the hierarchy operators against a naive traversal of each ancestor chain."""

import random

import pytest
from rosterlake.operators import hierarchy
from rosterlake.org import membership
from tests.builders import make_df, values


def _make_random_parents() -> dict[int, int | None]:
    rng = random.Random(4)
    return {
        node: rng.choice([None, *range(node // 40 * 40, node // 40 * 40 + 40)])
        for node in range(400)
    }


HIERARCHY_CASES = {
    "random forests and loops": _make_random_parents(),
    "a deep line and a huge team": {0: None}
    | {n: n - 1 if n < 300 else 5 for n in range(1, 700)},
    "a long loop with short tails": {n: (n + 1) % 70 for n in range(70)}
    | {70: 3, 71: 70, 72: 40, 73: 73},
    "only pairs": {0: 1, 1: 0, 2: 3, 3: 2},
}


def _get_ancestor_chain(parents: dict, node: int) -> list[int]:
    chain = [node]
    while parents[chain[-1]] is not None and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


@pytest.fixture(params=HIERARCHY_CASES)
def parents(request):
    return HIERARCHY_CASES[request.param]


@pytest.fixture
def links(spark, parents):
    rows = [(node, parent, node % 7) for node, parent in parents.items()]
    return make_df(spark, "node int, parent int, weight long", rows)


def test_trace_ancestor_chains(parents, links):
    chains = [_get_ancestor_chain(parents, node) for node in sorted(parents)]
    assert values(hierarchy.trace_ancestor_chains(links)) == [
        (
            chain[0],
            len(chain) - 1,
            chain[-1],
            parents[chain[-1]] is not None,
            parents[chain[-1]] == chain[0],
        )
        for chain in chains
    ]


def test_aggregate_descendants(parents, links):
    heights = dict.fromkeys(parents, 0)
    weights = dict.fromkeys(parents, 0)
    for node in parents:
        for distance, ancestor in enumerate(
            _get_ancestor_chain(parents, node)[1:], start=1
        ):
            heights[ancestor] = max(heights[ancestor], distance)
            weights[ancestor] += node % 7
    expected = [(node, heights[node], weights[node]) for node in sorted(parents)]
    assert values(hierarchy.aggregate_descendants(links, ["weight"])) == expected


def test_interval_contains_exactly_the_node_and_its_descendants(parents, links):
    labels = {
        row.node: row for row in hierarchy.assign_interval_labels(links).collect()
    }
    assert sorted(row.position for row in labels.values()) == list(
        range(1, len(parents) + 1)
    )
    subtree_positions = {node: [] for node in parents}
    for node in parents:
        for ancestor in _get_ancestor_chain(parents, node):
            subtree_positions[ancestor].append(labels[node].position)
    assert all(
        sorted(subtree_positions[node])
        == list(range(row.range_start, row.range_end + 1))
        for node, row in labels.items()
    )


def test_membership_index_is_empty_for_empty_input(spark):
    assert (
        values(
            membership.build_membership_index(
                make_df(spark, "employee_id string, manager_id string", [])
            )
        )
        == []
    )
