import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from optiledger.llm.vector_codes import AccessTree, compress_vectors


def by_hand(rows, parts, entries, rounds):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)], label) for i, v, label in kept]
    books = [[v[p] for _, v, _ in sorted(cut, key=lambda r: r[0])[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        own = [[[] for _ in book] for book in books]
        for _, v, _ in cut:
            for p, x in enumerate(v):
                own[p][nearest(p, x)[1]].append(x)
        books = [[[sum(c) // len(xs) for c in zip(*xs)] if xs else e for e, xs in zip(book, mine)]
                 for book, mine in zip(books, own)]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    found = [(i, [nearest(p, x) for p, x in enumerate(v)], label) for i, v, label in cut]
    by_label = Counter()
    for _, near, label in found:
        by_label[label] += sum(d for d, _ in near)
    return sorted((i, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), by_label[label], digest)
                  for i, near, label in found)


SCHEMA = "vec_id long, embedding array<float>, label int, code string"


@pytest.mark.parametrize("n,length,entries", [(400, 16, 16), (5, 8, 16), (300, 24, 40)])
def test_equals_plain_integer_arithmetic(spark, n, length, entries):
    r = np.random.default_rng(n)
    # Coarse values, so that distances often tie.
    rows = [(int(i), (r.integers(-4, 5, length) / 8).tolist(), [None, 1, 2][i % 3]) for i in r.permutation(n)]
    odd = [(1000, None, 1), (1001, [None] + [0.5] * (length - 1), 1), (1002, [math.nan] * length, 1),
           (1003, [math.inf] * length, 1), (1004, rows[0][1], 1)]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA).repartition(4)
    got = sorted(map(tuple, compress_vectors(df, entries=entries).collect()))
    assert got == by_hand(rows + odd, 8, entries, 6)


def test_tree_finds_the_lowest_of_the_nearest():
    r = np.random.default_rng(1)
    entries, points = r.integers(-9, 9, (200, 3)), r.integers(-9, 9, (2000, 3))
    distance = ((points[:, None] - entries[None]) ** 2).sum(-1)
    index, best = AccessTree(entries).nearest(points)
    assert (index == distance.argmin(1)).all() and (best == distance.min(1)).all()


def test_short_vectors_and_empty_table(spark):
    rows = [(1, [0.5] * 8, 1, "x"), (2, [0.5] * 4, 1, "x"), (3, [], 1, "x"), (None, [0.25] * 8, 1, "x")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {g.vec_id: g.code for g in got} == {1: "00" * 8, None: "01" * 8}
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 7, 1, "x")], SCHEMA))
