"""Readers and writers round-trip small files written by the test."""

import datetime as dt
import json

from pyspark.sql import types as T

from tapwise.sources import files


def test_csv_with_index_and_semicolons(spark, tmp_path):
    p = tmp_path / "a.csv"
    p.write_text(";postcode;region\n0;1011;North\n1;1012;South\n")
    schema = T.StructType([T.StructField("postcode", T.IntegerType()), T.StructField("region", T.StringType())])
    rows = files.read_csv(spark, str(p), schema, sep=";", index_column=True).collect()
    assert [(r["postcode"], r["region"]) for r in rows] == [(1011, "North"), (1012, "South")]


def test_telemetry_text(spark, tmp_path):
    p = tmp_path / "t.txt"
    p.write_text("2015-03-01T10:00:00Z|1.5|OK\n2015-03-01T10:01:00Z||MISSING\n")
    rows = files.read_telemetry_text(spark, str(p)).orderBy("ts").collect()
    assert rows[0]["ts"] == dt.datetime(2015, 3, 1, 10, 0) and rows[0]["demand_m3"] == 1.5
    assert rows[1]["demand_m3"] is None


def test_decimal_comma_and_blanks(spark, tmp_path):
    p = tmp_path / "w.csv"
    p.write_text("day;sun;rain\n2015-01-01;12,4;\n2015-01-02;x;0,5\n")
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("sun", T.StringType()), T.StructField("rain", T.StringType())])
    nulls = files.read_decimal_comma_csv(spark, str(p), schema, ["sun", "rain"]).orderBy("day").collect()
    zeros = files.read_decimal_comma_csv(spark, str(p), schema, ["sun", "rain"], blank_as_zero=True).orderBy("day").collect()
    assert (nulls[0]["sun"], nulls[0]["rain"], nulls[1]["sun"]) == (12.4, None, None)
    assert (zeros[0]["rain"], zeros[1]["sun"], zeros[1]["rain"]) == (0.0, 0.0, 0.5)


def test_geojson_features(spark, tmp_path):
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"wijkcode": "WK01", "woningvoorraad": "120"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}]}
    (tmp_path / "f.json").write_text(json.dumps(fc))
    row = files.read_features(spark, str(tmp_path / "f.json"), {"wijkcode": "string", "woningvoorraad": "int"}).first()
    assert row["wijkcode"] == "WK01" and row["woningvoorraad"] == 120 and row["geometry"][0][2] == [1.0, 1.0]


def test_sharded_write_and_append(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "date_add(date'2015-01-01', cast(id as int)) as day")
    back = files.write_sharded(df, str(tmp_path / "s"), "day", 5)
    assert back.count() == 100 and len(list((tmp_path / "s").glob("*.parquet"))) == 5
    files.append_table(df.limit(3), str(tmp_path / "t"))
    files.append_table(df.limit(2), str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 5
    files.write_csv(df.limit(2), str(tmp_path / "c"))
    assert spark.read.option("header", True).csv(str(tmp_path / "c")).count() == 2
