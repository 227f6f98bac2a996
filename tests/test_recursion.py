"""Test the recursion operators against a reference breadth-first search."""

import random

import pytest

from tallyhouse.operators import recursion
from tallyhouse.operators.recursion import find_shortest_paths, iterate_to_fixpoint
from tests.helpers import bag, table


def search(seeds, edges) -> list[tuple]:
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        paths = [
            (frontier[u][0] + 1, frontier[u][1], v)
            for u, v in edges
            if u in frontier and v not in visited
        ]
        frontier = {
            node: (hops, seed) for hops, seed, node in sorted(paths, reverse=True)
        }
        visited = visited | frontier
    return [(node, *path) for node, path in visited.items()]


def hops(spark, seeds, edges):
    return find_shortest_paths(
        table(spark, "node int", zip(seeds)),
        table(spark, "source int, target int", edges),
    )


@pytest.mark.parametrize("max_bytes", [10**6, 0])
def test_fixpoint_iteration_terminates_on_cycles(spark, max_bytes):
    seeds = table(spark, "modulus int, n int", [(7, 1), (7, 1), (5, 3), (5, None)])
    actual = iterate_to_fixpoint(
        seeds,
        lambda df: df.withColumn("n", df.n * 2 % df.modulus),
        max_broadcast_bytes=max_bytes,
    )
    assert bag(actual) == bag(
        [(7, 1), (7, 2), (7, 4), (5, 3), (5, 1), (5, 2), (5, 4), (5, None)]
    )


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(1)
    edges = [
        (rng.randrange(60), rng.choice([0, rng.randrange(60), rng.randrange(60)]))
        for _ in range(260)
    ]
    seeds = [41, 7, 7, 23, 99]
    assert bag(hops(spark, seeds, [*edges, *edges, (7, None), (None, 98)])) == bag(
        search(seeds, edges)
    )
    assert hops(spark, [], edges).collect() == []


def test_long_chain_with_cycles_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_step = recursion._BreadthFirstSearch.step
    monkeypatch.setattr(
        recursion._BreadthFirstSearch,
        "step",
        lambda *args: iterations.append(1) or original_step(*args),
    )
    edges = [(n, n + 1) for n in (*range(400), *range(-150, -1))] + [
        (n, n - 3) for n in range(5, 400, 50)
    ]
    edges += [(-1, 150), (200, 230), (400, 390)]
    assert bag(hops(spark, [0, -150], edges)) == bag(search([0, -150], edges))
    assert len(iterations) < 20
