import random

import numpy as np
import pytest

from statline.operators import graphs
from statline.plans.network import jobs
from statline.plans.network.sql import MENTION_EDGES
from tests.made_up import make_df, post
from tests.support import get_test_data_dir, rows, run_sql


def reference_bfs(edges, start_nodes) -> dict:
    hops = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for source, target in edges:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def reference_pagerank(edges, damping=0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, ranks, strict=True))


def random_edges(num_nodes: int, num_edges: int) -> list[tuple]:
    rng = random.Random(num_nodes)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [(n, n + 1) for n in range(300)] + [(300, 7), (400, 401)], id="long circle"
        ),
        pytest.param(
            [(n, n + step) for n in range(120) for step in (1, 2, 3)], id="ladder"
        ),
        pytest.param(random_edges(80, 120), id="random"),
    ],
)
def test_hop_counts_match_reference_bfs(spark, edges):
    hops_df = graphs.compute_hop_counts(
        make_df(spark, "src int, dst int", edges),
        make_df(spark, "node int", [(0,), (0,), (2,)]),
    )
    assert rows(hops_df) == sorted(reference_bfs(edges, [0, 2]).items())


def test_connected_components_are_labelled_by_min_node_id(spark):
    chain = random.Random(4).sample(range(200, 330), 130)
    edges = [*random_edges(150, 90), *zip(chain, chain[1:], strict=False)]
    undirected = [edge for a, b in edges if a != b for edge in [(a, b), (b, a)]]
    expected = {
        node: min(reference_bfs(undirected, [node])) for node in dict(undirected)
    }
    components_df = graphs.connected_components(
        make_df(spark, "src int, dst int", edges)
    )
    assert rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(0, 1, 1)], id="one edge"),
        pytest.param([(0, 1, 1), (1, 0, 5)], id="pair"),
        pytest.param(
            [(n, (n + 1) % 5, 1) for n in range(5)] + [(9, 0, 1)], id="circle"
        ),
        pytest.param(
            [(0, n, n) for n in range(1, 40)] + [(n, 0, 1) for n in range(1, 30)],
            id="hub",
        ),
    ],
)
def test_pagerank_matches_exact_solution(spark, edges):
    edges_df = make_df(spark, "src int, dst int, weight int", edges)
    actual = dict(rows(graphs.pagerank(edges_df, max_edges_per_part=10)))
    assert actual == pytest.approx(reference_pagerank(edges), rel=1e-8)


def test_mention_influence_matches_reference_on_sample_data(spark):
    data_dir = get_test_data_dir("sf0.01")
    edges = rows(run_sql(data_dir, f"FROM {MENTION_EDGES}"))
    actual = rows(jobs.mention_influence(spark, data_dir))
    assert {row[0]: row[2] for row in actual} == pytest.approx(
        reference_pagerank(edges), rel=1e-8
    )
    assert all(
        in_degree == sum(edge[1] == node for edge in edges)
        for node, in_degree, _ in actual
    )


def test_mention_link_requires_three_posts_in_each_direction(spark, tables):
    specs = [
        ("Owls", "@FOX @elk @owls", 3),
        ("fox", "@owls @owls", 3),
        ("elk", "@owls @owls", 2),
    ]
    tables.add(
        "posts",
        *[
            post(user, n, None, txt=txt)
            for user, txt, count in specs
            for n in range(count)
        ],
    )
    assert rows(jobs.mention_circles(spark, tables.path)) == [
        ("elk", "elk", 1, 0),
        ("fox", "fox", 2, 1),
        ("owls", "fox", 2, 1),
    ]
