from pyspark.sql import functions as F

from tapwise.llm.quality import ACCEPT, document_quality, fit_quality, held_out, score_quality


def test_held_out_accuracy(spark):
    import os

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").filter("held_out").select("quality", "score", "predicted").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(rows) > 500
    assert (good.predicted == 1).mean() > 0.93
    assert (bad.predicted == 0).mean() > 0.8
    ranks = rows.score.rank()
    auc = (ranks[rows.quality == 1].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(bad))
    assert auc > 0.88, auc


def test_odd_texts_and_labels(spark):
    words = "the tide gauge was read at noon and the pump stopped".split()
    docs = [(i, " ".join(words[j % 10] for j in range(i, i + 9))) for i in range(40)]
    docs += [(100 + i, "!!! $$$ " * (i + 1)) for i in range(40)] + [(200, None), (201, ""), (None, "the tide"), (202, "pump " * 100_000)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("quality", F.lit("clash")).withColumn("most", F.lit(1))
    marks = [(i, int(i < 100)) for i in [*range(30), *range(100, 130)]] + [(5, 0), (7, None), (None, 1), (999, 1), (3, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    out = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(out) == 84 and all(0 <= r.score <= 1 for r in out)
    assert all((r.score >= ACCEPT) == (r.doc_id < 100) for r in out if r.doc_id is not None and r.doc_id < 200)
    for some in (labels.filter("quality = 1"), labels.limit(0)):  # nothing to learn from: all texts are accepted alike
        (score,) = {r.score for r in score_quality(docs, fit_quality(docs, some)).collect()}
        assert ACCEPT < score < 1
    assert fit_quality(docs.limit(0), labels).weights.max() == 0
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0


def test_held_out_is_a_fifth(spark):
    share = spark.range(10_000).select(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.18 < share < 0.22
