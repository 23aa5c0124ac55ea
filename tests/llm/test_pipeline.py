"""The corpus pipeline on small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_columns_and_accept_odd_rows(spark, tmp_path):
    base = str(tmp_path)
    text = " ".join(f"word{i % 83} other{i}" for i in range(60))
    rows = [(1, text, "en", "s", 1), (2, text + " more", "en", "s", 2), (3, "short", "en", None, 3), (None, None, None, None, None),
            (4, " ".join(f"quite{i} different{i % 50}" for i in range(70)), None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")
    spark.createDataFrame([(1, "nothing of this occurs")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    docs.write.parquet(f"{base}/documents.parquet")
    none = docs.where("false")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, base)
        assert out.columns[:5] == docs.columns or name == "source mix"
        assert stage(spark, none, base).count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).collect()} <= {1, 4}


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    text = " ".join(f"word{i % 83} other{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text + " more"), (1, "another text under the same id"), (5, None), (5, None),
            (6, "a text that nothing repeats")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit("clash")).withColumn("_key", F.lit("clash"))
    out = corpus_pipeline.distinct_texts(spark, docs, str(tmp_path))
    assert out.columns == docs.columns
    left = [r.text for r in out.collect()]
    assert len([t for t in left if t and t.startswith("word0")]) == 1
    assert sorted(t or "" for t in left if not (t and t.startswith("word0"))) == [
        "", "", "a text that nothing repeats", "another text under the same id"]
