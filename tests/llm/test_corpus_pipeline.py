"""The stages one after another, on made-up documents with odd rows."""

import corpus_pipeline
from sparestock.llm.tables import keep


def test_stages_take_effect_and_keep_clean_documents(spark, documents, texts, tmp_path):
    labels = spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = [documents]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(keep(stage(spark, kept[-1], str(tmp_path)), "stage"))
        if name != "token ids":
            assert kept[-1].columns == documents.columns
    _, clean, lines, unique, mixed, ids = kept
    # Columns named like those that operators add keep their values.
    others = ["size", "secrets", "kept", "rep"]
    for table in kept[1:-1]:
        assert {tuple(r) for r in table.select(*others).collect()} <= {(1, "own", "own", 2), (None,) * 4}
    assert clean.count() == lines.count() == documents.count()
    assert lines.where("text like '%A shared line%'").count() == 0
    assert sorted(r.doc_id or 0 for r in unique.collect()) == sorted(set(texts) - {2, 3, 4, 10} | {0})
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in unique.collect()}
    assert ids.count() == mixed.count() and ids.where("size(token_ids) = 0").count() == 0


def test_short_documents_lose_shared_lines_and_copied_ones_keep_theirs(spark, tmp_path):
    # Made-up texts: a long shared line in short documents, and twelve copies of one text.
    prose = lambda seed, words: " ".join(f"w{seed}x{i}" for i in range(words))
    shared, copied = prose(1, 40), f"{prose(2, 60)}\n{prose(3, 60)}"
    texts = {i: f"{prose(100 + i, 30)}\n{shared}" for i in range(12)} | {20 + i: copied for i in range(12)}
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in texts.items()], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_common_lines(spark, docs, str(tmp_path)).collect()}
    assert left == {i: prose(100 + i, 30) if i < 12 else copied for i in texts}


def test_stages_on_an_empty_table(spark, no_documents, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, str(tmp_path)), "stage")
    assert docs.count() == 0


def test_stages_keep_columns_and_rows_without_an_id(spark, tmp_path):
    # Made-up rows: two copies of one text without an id, and columns named like those of the operators.
    prose = lambda seed: " ".join(f"w{seed}x{i}" for i in range(50))
    rows = [(None, prose(1), 7, True, 8), (None, prose(1), 7, True, 8), (None, prose(2), 7, True, 8), (3, prose(3), 7, True, 8)]
    docs = spark.createDataFrame([(*row, "s", 1) for row in rows], "doc_id long, text string, copies int, toxic boolean, n_lines int, source string, n_chars long")
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = keep(stage(spark, docs, str(tmp_path)), "stage")
        found = docs.select("copies", "toxic", "n_lines").collect()
        assert {tuple(r) for r in found} == {(7, True, 8)}, name
        assert docs.select("text").distinct().count() == 3 and len(found) == (4 if name in ("toxicity", "line dedup") else 3)
