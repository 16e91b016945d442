import pytest

from optiledger.llm.mixing import mix_sources, sampled_copies, source_targets


def by_hand(sizes, weights=(1, 2, 3), most=3.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10, "c": 10}, {"a": 1000, "b": 5, "c": 1, None: 7, "": 0}, {"a": 4}, {"b": 0, "c": 0},
    {f"s{i}": (i * 37) % 11 * 100 for i in range(25)}])
def test_targets_equal_repeated_resharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(by_hand(sizes))


def test_sources_come_near_their_targets(documents):
    rows = [(i, "w " * (i % 40), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    rows += [(None, None, None), (5, "w", None), (5, "w", None)]
    df = documents(rows)
    got = sampled_copies(df).collect()
    taken, target = {}, {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size * r.rows
        target[r.source] = r.target
    for source, words in target.items():
        assert abs(taken[source] - words) <= 3 * 40
    assert sorted(map(str, got)) == sorted(map(str, sampled_copies(df.repartition(7)).collect()))


def test_mix_repeats_whole_rows(documents):
    df = documents([(i, "one two three", "ab"[i % 2]) for i in range(200)], ", size int, copies int")
    mixed = mix_sources(df)
    assert mixed.columns == df.columns
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["a"] - 67) <= 1 and abs(count["b"] - 133) <= 1
    assert mix_sources(documents([])).count() == 0


def test_clashing_columns_stay(documents):
    rows = [(i, "w " * 10, "s") for i in range(30)]
    got = mix_sources(documents(rows, ", _id int, _size int, _nth int, _copies int")).collect()
    assert got and {(r._id, r._size, r._nth, r._copies) for r in got} == {(0, 0, 0, 0)}
