import random

import pyarrow as pa

from optiledger.llm.quality import keep_good, score_quality, text_features

WORDS = "river stone walks under bright quiet morning while people carry bread toward town".split()


def made_up(seed, good):
    """Made-up prose, or the same words as shouting junk."""
    r = random.Random(seed)
    words = [r.choice(WORDS) for _ in range(r.randint(8, 60))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def corpus(documents, spark, extra=""):
    rows = [(i, made_up(i, i % 3 > 0), f"site{i % 7}") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 450)] + [(None, 1), (7, None), (10**9, 0)],
                                   "doc_id long, quality int")
    return documents(rows + [(None, None, None), (2000, "", "site1"), (2001, " \n ", "site1")], extra), labels


def test_held_out_accuracy(documents, spark):
    df, labels = corpus(documents, spark, ", kept int, evidence int")
    got = score_quality(df, labels).select("document.doc_id", "kept", "quality").collect()
    held_out = [r for r in got if r.doc_id is not None and 450 <= r.doc_id < 900]
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in held_out) >= 0.98 * len(held_out)
    assert not any(r.kept for r in got if r.doc_id is None or r.doc_id >= 2000)
    kept = keep_good(df, labels)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in got)


def test_sparse_sites_follow_the_corpus(documents, spark):
    rows = [(i, made_up(i, True), "good") for i in range(300)] + [(1000 + i, made_up(i, False), "bad") for i in range(300)]
    rows += [(5000, made_up(1, False), "new")]
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(200)],
                                   "doc_id long, quality int")
    prior = {r.source: r.site_prior for r in score_quality(documents(rows), labels).select(
        "document.source", "site_prior").distinct().collect()}
    assert prior["bad"] < 0.1 < prior["new"] < 0.9 < prior["good"]


def test_no_labels_and_empty_table(documents, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(documents([(1, "some words", "s")]), none).count() == 1
    assert score_quality(documents([]), none).count() == 0


def test_features_of_odd_texts():
    found = text_features(pa.array(["", "a a a a", "x" * 100_000, "A! b"]))
    assert found[0].sum() == 0
    assert found[1][2] == 1 and found[2][0] == 1 and found[3][0] == 2
