"""Stages of the corpus pipeline on small rows made up here."""

import corpus_pipeline


def test_documents_without_known_languages_stay(spark):
    texts = ["some words", "été", "語", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_stages_take_texts_in_small_batches(spark, tmp_path, monkeypatch):
    words = " ".join(f"word{i}" for i in range(30_000))
    docs = spark.range(100).selectExpr("id AS doc_id", f"concat(id, ' {words}') AS text").coalesce(1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, _: docs.mapInArrow(sizes, "size long"))])
    found = [r["size"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) > 25_000_000 and max(found) < corpus_pipeline.BATCH_BYTES + 1_000_000
    assert spark.conf.get(setting) == before
