"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

import datetime as dt
import math

import duckdb

TABLES = ["readings", "ledger", "postcodes", "telemetry", "weather", "listings", "reviews", "neighbourhood_regions",
          "region_features", "object_register", "hotels", "hotel_regions", "areas", "planning"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.4e}") for v in row)


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-6, abs_tol: float = 1e-6):
    cols, expected = duck(data_dir, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    key_cols = [i for i, c in enumerate(cols) if not isinstance(next((r[i] for r in expected if r[i] is not None), ""), float)]

    def sort_key(row):
        return tuple((row[i] is None, str(_norm(row[i]))) for i in key_cols) + _key(row)

    got.sort(key=sort_key)
    expected = sorted(expected, key=sort_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            a, b = _norm(a), _norm(b)
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)
