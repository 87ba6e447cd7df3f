import pytest

from tapwise.llm.successors import with_next_text


@pytest.mark.parametrize("setting", ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.exchange.reuse"])
@pytest.mark.parametrize("value", [True, False])
def test_every_document_once_beside_the_next(spark, setting, value):
    rows = [(i * i - 500, f"text {i}", i) for i in range(3000)]
    before = spark.conf.get(setting)
    spark.conf.set(setting, ("10m" if value else "-1") if "Threshold" in setting else str(value).lower())
    try:
        got = [tuple(r) for r in with_next_text(spark.createDataFrame(rows, "doc_id long, text string, range int").repartition(7)).collect()]
    finally:
        spark.conf.set(setting, before)
    rows.sort(reverse=True)
    assert sorted(got, reverse=True) == [(i, text, after) for (i, text, _), (_, after, _) in zip(rows, rows[1:] + rows[:1])]


def test_odd_rows(spark):
    table = lambda rows: with_next_text(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in table([(7, "alone")]).collect()] == [(7, "alone", "alone")]
    assert table([]).count() == 0
    got = {tuple(r) for r in table([(2, "b"), (None, "none"), (5, None), (2, "b")]).collect()}
    assert got == {(5, "", "b"), (2, "b", "b"), (2, "b", "none"), (None, "none", "")}
    same = table([(1, str(i)) for i in range(500)]).collect()
    assert sorted(int(r.text) for r in same) == sorted(int(r.next) for r in same) == list(range(500))
