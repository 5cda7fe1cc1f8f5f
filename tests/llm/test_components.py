"""Connected components against a plain search."""

import random

from orderlens.llm.components import connected_components


def _expected(links):
    lowest = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a in lowest and b in lowest and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def test_components_of_chains_stars_and_odd_links(spark):
    dice = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(201, 230)] + [(5, 210)]
    scattered = [(dice.randrange(1000, 1080), dice.randrange(1000, 1080)) for _ in range(50)]
    odd = [(None, 1), (2, None), (None, None), (3, 3), (100, 101)]
    links = chain + star + scattered + odd
    dice.shuffle(links)
    table = spark.createDataFrame(links, "one long, other long")
    rows = connected_components(table, "one", "other").collect()
    assert {r.id: r.component_id for r in rows} == _expected(links) and len(rows) == len(_expected(links))
    assert connected_components(table.limit(0), "one", "other").count() == 0
