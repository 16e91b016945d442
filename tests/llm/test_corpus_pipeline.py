import random

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ber", "lin", "tor", "mas", "vel") for b in ("an", "ist", "or", "ule", "en", "ik")]


def text(seed, words=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(words)) + "."


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rows = [(i, text(i), f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, text(i).upper().replace(" ", "!! "), "s0") for i in range(100)]  # made-up junk
    rows += [(2000 + i, text(0) + " ", "s1") for i in range(20)]
    rows += [(3000 + i, text(1) + f" tail{i}", "s2") for i in range(20)]
    rows += [(4000, None, None), (4001, "", "s1")]
    df = documents(rows)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 1000)) for i in [*range(0, 300, 2), *range(1000, 1100, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, docs = [], df
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == df.columns
        out.write.parquet(str(tmp_path / f"stage{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{number}"))
        kept.append([r.doc_id for r in docs.collect()])
    assert set(kept[0]) == {i for i, _, _ in rows if not 1000 <= i < 2000 and i < 4000}
    assert len(set(kept[1]) & ({0} | set(range(2000, 2020)))) == 1 and len(kept[1]) == 320
    assert set(kept[2]) == {i for i in kept[1] if i < 300 or 2000 <= i < 3000}
    assert set(kept[3]) <= set(kept[2])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == sorted(kept[3])
