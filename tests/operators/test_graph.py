import random
from itertools import pairwise

import pytest

from tests.support import assert_rows, list_scratch_tables
from tetralens.operators.frames import create_literal_df
from tetralens.operators.graph import find_chain_roots, connected_components


def follow_pointers(pointers, node):
    visited = set()
    while node in pointers:
        if node in visited:
            return None, None
        visited.add(node)
        node = pointers[node]
    return node, len(visited)


def reference_components(edges):
    components = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    chain = dict(pairwise(random.Random(1).sample(range(200), 70)))
    cycles = {
        500: 501,
        501: 500,
        502: 500,
        600: 601,
        601: 602,
        602: 600,
        603: 604,
        604: 601,
    }
    pointers = chain | cycles | dict.fromkeys(range(700, 730), next(iter(chain)))
    tables_before = list_scratch_tables(spark)
    roots_df = find_chain_roots(
        create_literal_df(spark, pointers.items(), "node bigint, target bigint")
    )
    assert_rows(
        roots_df,
        [
            (node, target, *follow_pointers(pointers, node))
            for node, target in pointers.items()
        ],
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(-150, 0)),
        *[(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        *[(900, 900), (901, None), (2**40, 902), (902, 2**40)],
    ]
    tables_before = list_scratch_tables(spark)
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(components_df, reference_components(edges))
    assert len(list_scratch_tables(spark) - tables_before) == 1


@pytest.mark.usefixtures("large_scale")
def test_connected_components_with_high_degree_node(spark):
    edges = [(leaf, 50) for leaf in range(100)] + [(99, 200), (300, 301)]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(components_df, reference_components(edges))


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(
        create_literal_df(spark, [], "a bigint, b bigint")
    ).isEmpty()
    assert find_chain_roots(
        create_literal_df(spark, [], "node bigint, target bigint")
    ).isEmpty()
