import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_on_generated_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, labels, counts = docs.columns, spark.read.parquet(f"{sf001}/labels.parquet"), [docs.count()]
    good = docs.join(labels.filter("quality = 1"), "doc_id").select("doc_id")
    for name, stage in STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, sf001).cache()
        counts.append(docs.count())
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name == "quality_filter":
            assert docs.join(good, "doc_id").count() > 0.9 * good.count()
    assert counts[0] > counts[1] > counts[2] == counts[3] < counts[4]


def test_run_encodes_what_is_left(spark, sf001):
    out = run(spark, sf001)
    assert out.count() > 500
    assert out.filter(~F.col("intact") | (F.size("tokens") != F.col("n_tokens"))).count() == 0


@pytest.mark.parametrize("number", range(len(STAGES)))
def test_odd_rows(spark, sf001, number):
    rows = [(None, None, None, None, None), (None, "no id", "en", "a", 5), (1, None, "en", None, None), (2, "", None, "", 0)]
    rows += [(3, "again and again " * 40, "en", "a", 600)] * 2 + [(4, "a tie of words", "en", "b", 14), (5, "a tie of words", "en", "c", 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.unionByName(spark.read.parquet(f"{sf001}/documents.parquet").withColumn("doc_id", F.col("doc_id") + 100))
    if number == 0:  # labels name documents of the table as it is
        docs = docs.withColumn("doc_id", F.when(F.col("doc_id") >= 100, F.col("doc_id") - 100).otherwise(F.col("doc_id") + 10_000))
    assert STAGES[number][1](spark, docs, sf001).count() > 0
    assert STAGES[number][1](spark, docs.limit(0), sf001).count() == 0


def test_a_task_of_the_encoding_runs_one_worker(spark, sf001, capsys):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(10)
    dict(STAGES)["token_encoding"](spark, docs, sf001).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
