"""Connected components against a plain search, on paths, stars, cycles and random links."""

import random

import pytest

from tallywick.llm.components import connected_components

RNG = random.Random(3)
GRAPHS = {
    "empty": [],
    "loop": [(4, 4)],
    "pair twice": [(2, 1), (1, 2), (2, 1)],
    "path": [(k, k + 1) for k in range(40)],
    "shuffled path": list(zip(*(lambda p: (p, p[1:]))(RNG.sample(range(60), 60)))),
    "star around its largest node": [(99, k) for k in range(30)],
    "cycle": [(k, (k + 1) % 9) for k in range(9)],
    "random": [(RNG.randrange(-80, 80), RNG.randrange(-80, 80)) for _ in range(70)],
}


def plain_components(links):
    name = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return sorted(name.items())


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_components(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == plain_components(links)
