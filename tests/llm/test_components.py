"""Connected components against a plain union of sets, on graphs with hubs, chains and loops."""

import random

import pytest

from courtline.llm.components import connected_components


def plain_components(links):
    group = {}
    for a, b in links:
        if a != b:
            joined = group.get(a, {a}) | group.get(b, {b})
            for node in joined:
                group[node] = joined
    return {node: min(nodes) for node, nodes in group.items()}


def random_graph():
    draw = random.Random(3)
    hub = [(5_000, n) for n in range(5_001, 7_500)] + [(n, 40) for n in range(6_000, 6_300)]
    chain = [(n + 1, n) for n in range(9_000, 9_060)]
    sparse = [(draw.randrange(10_000, 11_500), draw.randrange(10_000, 11_500)) for _ in range(900)]
    return hub + chain + sparse


@pytest.mark.parametrize("links", [
    random_graph(), [(2, 1), (1, 2), (2, 1), (3, 3)], [(-4, 7), (7, 9)], []], ids=["mixed", "repeats and loops", "negative", "none"])
def test_components_equal_a_plain_union(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == plain_components(links)
    assert len(found) == len({r.id for r in found})
