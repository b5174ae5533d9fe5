"""Connected components against a search by hand, with hubs, chains and repeated edges."""

import random

import pytest

from quarterlens.llm import components


@pytest.mark.parametrize("hub_share", [1e-3, 0.1])
def test_components_of_hubs_and_chains(spark, monkeypatch, hub_share):
    monkeypatch.setattr(components, "HUB_SHARE", hub_share)
    rng = random.Random(5)
    edges = [(500, k) for k in range(501, 900)] + [(k, k + 1) for k in range(1000, 1030)] + [(7, 7), (3, 2), (2, 3), (3, 2)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)] + [(899, -4), (1030, 1015)]
    neighbours: dict[int, set[int]] = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    root: dict[int, int] = {}
    for start in sorted(neighbours):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in root:
                root[node] = start
                waiting.extend(neighbours[node])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {tuple(r) for r in found} == {(node, low) for node, low in root.items() if node != low}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
