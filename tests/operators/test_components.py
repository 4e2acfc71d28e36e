import random
from collections import defaultdict

import pytest

from quorumscope.operators.components import connected_components
from tests.support import LARGE_DATA_CONF, collect_rows, settings


def brute_force_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if None not in (a, b) and a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = set()
    while neighbours:
        visited, stack = set(), [next(iter(neighbours))]
        while stack:
            visited.add(node := stack.pop())
            stack += neighbours.pop(node, ())
        components.add(frozenset(visited))
    return components


@pytest.mark.parametrize(
    ("layout", "edges_at_once"), [({}, 10**6), (LARGE_DATA_CONF, 300)]
)
def test_finds_components_in_chain_star_and_sparse_graphs(spark, layout, edges_at_once):
    rng = random.Random(9)
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star = [("hub", f"h{n}") for n in range(600)]
    sparse = [(f"s{rng.randrange(600)}", f"s{rng.randrange(600)}") for _ in range(300)]
    edges = [
        *chain,
        *star,
        *sparse,
        *chain[:20],
        ("loop", "loop"),
        ("x", None),
        ("", "é"),
    ]

    with settings(
        spark, {**layout, "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges_df = spark.createDataFrame(edges, "a string, b string")
        node_labels = collect_rows(connected_components(edges_df, edges_at_once))

    nodes_by_component = defaultdict(list)
    for node, component in node_labels:
        nodes_by_component[component].append(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        edges
    )
    assert len(node_labels) == len(dict(node_labels))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
