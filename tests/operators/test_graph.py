"""Compare graph operators with simple reference implementations, using few and many blocks."""

import random
from itertools import pairwise

import pytest

from railwait.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    shortest_paths,
)
from tests.support import (
    assert_rows,
    group_by_label,
    reference_connected_components,
    collect_sorted_rows,
    table,
)

EDGES_SCHEMA = "source int, target int, cost bigint, line int"


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 40])
def test_components_match_reference_for_chain_star_and_random_edges(edges_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(200)]
    edges += [(rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(80)]
    edges += [(5000, 5000), *edges[:5]]
    components_df = connected_components(
        table(edges, "source int, target int"), edges_per_task
    )
    assert group_by_label(
        collect_sorted_rows(components_df)
    ) == reference_connected_components(edges)


def test_long_unordered_chain_is_labeled_with_min_node_id():
    nodes = random.Random(3).sample(range(10**6), 5_000)
    components_df = connected_components(
        table(pairwise(nodes), "source int, target int")
    )
    assert_rows(components_df, [(node, min(nodes)) for node in nodes])


def test_empty_graph_has_no_components():
    assert_rows(connected_components(table([], "source string, target string")), [])


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 60])
def test_shortest_paths_minimize_cost_then_hop_count(edges_per_task):
    rng = random.Random(2)
    edges = [(n, n + 1, rng.randrange(3), n // 40) for n in range(120)]
    edges += [
        (rng.randrange(130), rng.randrange(120), rng.randrange(30), 9)
        for _ in range(25)
    ]
    distances = {0: (0, 0)}
    for _ in edges:
        for source, target, cost, _ in edges:
            if source in distances:
                distance = (distances[source][0] + cost, distances[source][1] + 1)
                distances[target] = min(distances.get(target, distance), distance)

    paths_df = shortest_paths(
        table(edges, EDGES_SCHEMA), table([[0]], "node int"), "line", edges_per_task
    )
    assert_rows(paths_df, [(node, *distance) for node, distance in distances.items()])


def test_chain_crossing_blocks_at_every_hop_converges_in_few_iterations():
    rng = random.Random(4)
    nodes = rng.sample(range(10**6), 250)
    edges = [
        (*pair[::step], 2, rng.randrange(999))
        for pair in pairwise(nodes)
        for step in (1, -1)
    ]
    paths_df = shortest_paths(
        table(edges, EDGES_SCHEMA), table([nodes[:1]], "node int"), "line"
    )
    assert_rows(paths_df, [(node, 2 * hops, hops) for hops, node in enumerate(nodes)])
    assert int(paths_df.inputFiles()[0].split("best-")[1].partition("/")[0]) < 25


def test_isolated_source_node_reaches_itself():
    assert_rows(
        shortest_paths(table([], EDGES_SCHEMA), table([[7]], "node int"), "line"),
        [(7, 0, 0)],
    )
