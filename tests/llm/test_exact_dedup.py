import hashlib
import re

from optiledger.llm.exact_dedup import copy_groups, drop_exact_copies


def by_hand(rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(found)[1], len(found), hashlib.sha256(key.encode()).hexdigest())
            for key, found in groups.items() for _, i in found}


def test_groups_equal_a_plain_grouping(documents):
    rows = [(1, "a b c", "s"), (2, "abc", "s"), (3, "a  b c", None), (4, None, "s"), (5, "", "s"), (6, " \n", "s"),
            (7, "a" * 200_000, "s"), (8, "a" * 200_000 + " ", "s"), (9, "é x", "s"), (10, "éx", "s")]
    rows += [(100 + i, "same text", "hot") for i in range(3000)]
    got = copy_groups(documents(rows).repartition(6)).collect()
    want = by_hand(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id]
        assert r.kept == (r.doc_id == r.keep_id)


def test_repeated_rows_and_null_ids_keep_one_row(documents):
    rows = [(1, "x", "s"), (1, "x", "s"), (None, "x", "s"), (None, "y", "s"), (None, "y", "s")]
    got = copy_groups(documents(rows)).collect()
    assert sum(r.kept for r in got) == 2
    kept = drop_exact_copies(documents(rows, ", kept int, _id int"))
    assert kept.columns[-2:] == ["kept", "_id"]
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id) == [(1, "x")]
    assert kept.count() == 2


def test_empty_table(documents):
    assert copy_groups(documents([])).count() == 0
    assert drop_exact_copies(documents([])).count() == 0
