import random

from riverbed.llm.components import components


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    chain = [(k, k + 1) for k in range(60)]
    star = [(500, k) for k in range(501, 540)]
    shuffled = list(range(1000, 1080))
    rng.shuffle(shuffled)
    links = chain + star + list(zip(shuffled, shuffled[1:])) + [(7, 7), (None, 3), (3, 4), (4, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {k: 0 for k in range(61)} | {k: 500 for k in range(500, 540)} | {k: 1000 for k in shuffled}
    assert found == expected


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
