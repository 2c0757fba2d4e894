"""Steps of the corpus pipeline. All texts here are made up for the test."""

import corpus_pipeline


def test_few_ids_are_taken_out_without_a_shuffle(spark):
    docs = spark.createDataFrame([(i if i else None, f"t{i}", i) for i in range(9)] * 2, "doc_id long, text string, `a.b` int")
    gone = spark.createDataFrame([(2,), (2,), (5,), (None,)], "doc_id long")
    kept = corpus_pipeline.without(docs, gone)
    assert sorted(r["a.b"] for r in kept.collect()) == sorted([0, 1, 3, 4, 6, 7, 8] * 2)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
