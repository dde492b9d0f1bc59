"""The corpus pipeline over a given table and over odd documents."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.select("doc_id").distinct().count(), stage(spark, kept, sf001).persist()
        assert kept.schema == documents.schema and 0 < kept.select("doc_id").distinct().count() <= before, name
        if name == "quality":
            stay = {r.doc_id for r in kept.select("doc_id").collect()}
            right = [(i in stay) == (q == 1) for i, q in labels.items()]
            assert sum(right) > 0.95 * len(right)
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    filled = pieces.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in filled) <= 1024 and sum(r[1] for r in filled) > 0.98 * 1024 * len(filled)


def test_odd_and_missing_documents(spark, tmp_path):
    """Null and empty texts, repeated rows and no rows pass every stage; what has no words is no good document."""
    rows = [(None, None, None, None), (1, "", "a", 0), (1, "", "a", 0), (2, "word " * 30_000, None, None)]
    for name, held in (("odd", rows), ("none", [])):
        root = str(tmp_path / name)
        spark.createDataFrame(held, "doc_id long, text string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        assert corpus_pipeline.run(spark, root).isEmpty()
