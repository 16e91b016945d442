import random
import re

import numpy as np
import pytest

from optiledger.llm import shingle_join
from optiledger.llm.shingle_join import similar_groups


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(rows, size, percent):
    sets = [(i, shingle_set(t, size)) for i, t, _ in rows]
    group = {i: i for i, _ in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                i_, j_ = top(i), top(j)
                group[max(i_, j_)] = min(i_, j_)
    return {i: (len(a), top(i)) for i, a in sets}


def edited(seed, words, edits):
    r = random.Random(seed)
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**9)}"
    return " ".join(words)


def corpus():
    r = random.Random(1)
    rows, i = [], 0
    for base in range(12):
        words = [f"w{r.randrange(300)}" for _ in range(r.choice([3, 20, 90, 400]))]
        for copy in range(r.choice([1, 5, 25])):
            rows.append((i, edited(i, words, r.randrange(1 + len(words) // 20)), "s"))
            i += 1
    shared = " ".join(f"licence{n}" for n in range(60))
    rows += [(1000 + n, f"{shared} {edited(n, ['x'] * 10, 10 * (n % 3))}", "s") for n in range(60)]
    rows += [(2000, None, "s"), (2001, "", "s"), (2002, " \t", "s"), (2003, "One Two", "s"), (2004, "one\ntwo", "s"),
             (2005, "word " * 50_000, "s"), (2006, "word word word word word", "s")]
    return rows


@pytest.mark.parametrize("size,percent,block", [(4, 85, 1024), (5, 80, 8)])
def test_groups_equal_brute_force(documents, size, percent, block):
    rows = corpus()
    got = similar_groups(documents(rows, ", node int").repartition(5), size=size, percent=percent, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows, size, percent)


def test_parity_never_exceeds_the_difference():
    random_ = np.random.default_rng(2)
    for n in (1, 10, 300, 5000):
        a = np.unique(random_.integers(0, 1 << 63, n, dtype=np.uint64))
        b = np.unique(np.r_[a[n // 5:], random_.integers(0, 1 << 63, n // 7, dtype=np.uint64)])
        x, y = (np.frombuffer(shingle_join.parity(s), np.uint64) for s in (a, b))
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_null_ids_and_empty_table(documents):
    got = similar_groups(documents([(None, "a b c d e f", "s"), (3, "a b c d e f", "s"), (3, "a b c d e f", "s")])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("3", 3), ("3", 3), ("None", None)]
    assert similar_groups(documents([])).count() == 0
