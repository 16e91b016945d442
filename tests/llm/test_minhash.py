import numpy as np
import pytest

from optiledger.llm.minhash import half_keys, near_copies
from test_shingle_join import by_hand, corpus


@pytest.mark.parametrize("size,percent", [(5, 85), (4, 90)])
def test_groups_equal_brute_force(documents, size, percent):
    rows = corpus()
    got = near_copies(documents(rows, ", node int, n int").repartition(5), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_half_keys_agree_as_often_as_three_shingles_do():
    r = np.random.default_rng(3)
    agreed = []
    for _ in range(300):
        shared, left, right = (r.integers(0, 1 << 63, n, dtype=np.uint64) for n in (170, 15, 15))
        agreed.append(half_keys(np.sort(np.r_[shared, left])) == half_keys(np.sort(np.r_[shared, right])))
    assert abs(np.mean(agreed) - (170 / 200) ** 3) < 0.03


def test_a_row_without_id_hides_no_link(documents):
    words = [f"w{i}" for i in range(200)]
    near = " ".join(words[:195])
    rows = [(None, " ".join(words), "s"), (8, " ".join(words), "s"), (5, near, "s")]
    got = near_copies(documents(rows).coalesce(1), percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {None: None, 8: 5, 5: 5}


def test_null_ids_and_empty_table(documents):
    got = near_copies(documents([(None, "a b c d e f", "s"), (3, "a b c d e f", "s"), (3, "a b c d e f", "s")])).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [("3", 3, True), ("3", 3, True), ("None", None, True)]
    assert near_copies(documents([])).count() == 0


def test_a_large_group_is_joined_in_few_jobs(spark, documents):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1:]]), "s") for i in range(150)]
    sc = spark.sparkContext
    sc.setJobGroup("near copies", "")
    try:
        got = near_copies(documents(rows), percent=85).collect()
        jobs = sc.statusTracker().getJobIdsForGroup("near copies")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {r.component_id for r in got} == {0}
    assert len(jobs) < 150, len(jobs)
