"""Connected components against a plain search, and the passes a round makes."""

from __future__ import annotations

import random

from estatelake.llm import components
from tests.test_plans import plan


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(480, 530)] + [(None, 3), (3, None)]
    least = {n: n for a, b in links if None not in (a, b) and a != b for n in (a, b)}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted(least.items())


def test_a_round_reads_its_links_once_for_each_shuffle(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "high long, low long")
    assert "Union" not in plan(components._small_star(components._large_star(links)))
