import numpy as np
import pyarrow as pa

from optiledger.llm.neighbours import Hashes, _blocks, nearest

SCHEMA = "vec_id long, embedding array<float>, query_id int, score int"


def brute_force(ids, vectors, query, k):
    scores = vectors @ vectors[ids.index(query)]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return [(ids[i], scores[i]) for i in order]


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(3)
    x = (random.normal(size=(3000, 24)) * random.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    x[1000:1900] = x[0]  # a group of copies much larger than k
    ids = list(range(3000))
    df = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in zip(ids, x)], SCHEMA)
    got = {}
    for r in nearest(df, df.where("vec_id % 50 = 0"), k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    found = 0
    for query in range(0, 3000, 50):
        want = brute_force(ids, x.astype(float), query, 10)
        mine = [got[query][r] for r in range(1, 11)]
        assert mine == sorted(mine, key=lambda p: (-p[1], p[0]))
        found += len({i for i, _ in want} & {i for i, _ in mine})
        for i, score in mine:
            assert abs(score - x[i].astype(float) @ x[query].astype(float)) < 1e-9
    assert found >= 0.9 * 600
    assert [i for i, _ in (got[0][r] for r in range(1, 11))] == list(range(1000, 1010))


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, [0.9, 0.1])]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    got = nearest(df, df, k=20).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in (1, 2, 9) for b in (1, 2, 9) if a != b}
    assert nearest(df.limit(0), df.limit(0)).count() == 0
    assert nearest(df, df.limit(0)).count() == 0


def test_small_tables_give_all_candidates(spark):
    x = np.random.default_rng(4).normal(size=(15, 24))
    x[3] *= 100  # one long vector makes all others look alike
    df = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(x)], SCHEMA)
    got = nearest(df, df).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in range(15) for b in range(15) if a != b}
    assert len(got) == 15 * 14


def test_blocks_hold_each_vector_once():
    x = np.random.default_rng(5).normal(size=(700, 8))
    batches = [pa.RecordBatch.from_arrays([pa.array(np.arange(a, b)), pa.array(x[a:b].tolist())], names=["id", "vector"])
               for a, b in ((0, 250), (250, 700))]
    for probes in (None, 5):
        made = [b.to_pydict() for b in _blocks(Hashes(8, 9.0), probes, 300)(iter(batches))]
        assert [len(b["ids"][0]) // 8 for b in made] == [300, 300, 100]
        assert b"".join(b["vectors"][0] for b in made) == x.tobytes()
