import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_act_on_the_others(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up prose; "blarg" stands for an insult.
    clean = lambda i: "\n".join(f"On day {i} the {w} crossed {i * 7 + n} quiet fields near river {w}{i}." for n, w in enumerate("fox hare mole deer crow".split() * 4))
    passage = " ".join(f"clause{n}" for n in range(70))
    docs = [(i, clean(i), "en", "s", 0) for i in range(40)]
    docs += [(100 + i, clean(i + 50) + " blarg blarg", "en", "s", 0) for i in range(20)]
    docs += [(200, clean(3), "en", "s", 0), (201, clean(300) + "\n" + passage, "en", "s", 0), (202, clean(301) + "\n" + passage, "en", "s", 0)]
    docs += [(300, None, None, None, None), (301, "", "en", "s", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(d[0], 1, int(100 <= d[0] < 200)) for d in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, scratch)
        if name != "packing":
            assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            left.write.parquet(f"{scratch}/{name}")
            left = spark.read.parquet(f"{scratch}/{name}")
        kept = {r.doc_id: r for r in left.collect()}
        assert {*range(40), 201, 202} <= kept.keys()
        assert not any(100 <= i < 200 for i in kept)
        if name == "repeated_passages":
            assert kept[202].text.strip() == clean(301) and kept[202].n_chars == len(kept[202].text)
            assert kept[5].text == clean(5) and kept[201].text.endswith(passage)
    assert kept.keys() == {*range(40), 201, 202}
    assert left.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def _filters():
    return [(name, stage) for name, stage in corpus_pipeline.STAGES if name != "packing"]


def test_stages_leave_columns_of_the_names_they_use_alone(spark, scratch):
    text = lambda i: " ".join(f"word{i}x{n} and the quiet river" for n in range(30))
    names = "score predicted rejected lang_pred n_words n_removed component_id kept n_shingles label letters".split()
    rows = [(i, text(i), "en", *[f"{n}-{i}" for n in names]) for i in range(30)]
    rows += [(40, "river " * 200_000, "en", *["long"] * len(names)), (41, None, None, *["none"] * len(names))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in _filters():
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        kept = {r.doc_id: r for r in out.collect()}
        assert kept.keys() >= set(range(30)) and all(kept[i][n] == f"{n}-{i}" for i in range(30) for n in names)


def test_stages_without_labels_or_rows(spark, scratch):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in _filters():
        assert stage(spark, docs, scratch).count() == 2
        assert stage(spark, docs.limit(0), scratch).count() == 0
