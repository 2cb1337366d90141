"""The corpus pipeline on a small corpus with odd rows."""

import corpus_pipeline
from snapvault.llm.storage import stored


def test_stages_in_order(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert batches.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_of_each_group_stays(spark):
    text = " ".join(f"x{i}" for i in range(80))
    rows = [(3, text), (2, text + " y"), (2, text + " y"), (None, text), (7, "other words"), (8, None), (None, None), (5, "z " + text)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["2", "7", "8", "None"]


def test_run_on_whole_table(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 100
