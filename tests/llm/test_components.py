import random

from optiledger.llm import components
from optiledger.llm.components import connected_components


def reached(edges):
    least = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {node: low for node, low in least.items() if node != low}


def test_components_equal_spreading_by_hand(spark):
    r = random.Random(4)
    chain = [(n, n + 1) for n in range(100, 140)]
    mixed = [(r.randrange(-60, 60), r.randrange(-60, 60)) for _ in range(70)]
    edges = chain + mixed + [(b, a) for a, b in mixed[:20]] + [(500, 500)]
    r.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({row.node for row in got})
    assert {row.node: row.component for row in got} == reached(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_finished_stars_are_stored_once(spark, monkeypatch):
    stored = []

    def store(df):
        stored.append(df)
        return df.localCheckpoint()

    monkeypatch.setattr(components, "cut_lineage", store)
    edges = [(1, n) for n in range(2, 20)] + [(30, 31)]
    assert connected_components(spark.createDataFrame(edges, "a long, b long")).count() == 19
    assert len(stored) == 1
