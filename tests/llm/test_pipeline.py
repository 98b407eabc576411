"""The whole pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline

PASSAGES = ["a passage of ten words that very many documents share", "another passage that is found in quite a few documents"]


def test_pipeline_keeps_texts_and_drops_what_is_left_of_copies(spark, scratch):
    own = lambda k: " ".join(f"d{k}w{i}" for i in range(120))
    copied = "\n".join(" ".join(f"line{n}word{i}" for i in range(12)) for n in range(8))
    texts = [own(k) for k in range(8)] + [copied] * 5 + [f"{own(8)}\n{PASSAGES[0]}", f"{own(9)}\n{PASSAGES[0]}\n{PASSAGES[1]}", f"{own(10)}\n{PASSAGES[1]}", f"{own(11)}\n{PASSAGES[0]}\n{PASSAGES[1]}"]
    texts += [own(0) + " end", "too short", "", None]
    rows = [(k, t, "en", f"host{k}", len(t or "")) for k, t in enumerate(texts)] + [(None, own(12), "en", None, 1), (3, "the same id but short", "en", "x", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(12)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        if name != "line dedup":
            assert docs.columns == columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {k for k in left if k is not None} == {1, 2, 3, 4, 5, 6, 7, 12, 13, 14, 15, 16, 17}  # 12 is the last of five copies, 17 a near copy of 0
    assert None in left
    assert all(len(t.split()) >= 50 for t in left.values())
    assert [sum(p in t for t in left.values()) for p in PASSAGES] == [1, 1]

    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(left)
