"""Text exports are landed with every value and every line accounted for."""

import datetime as dt

import pytest

from tapwise.plans import landing


@pytest.fixture
def exports(tmp_path):
    texts = {
        "readings": ',consumption_id,object_id,start_date,end_date,estimated,consumption,postcode,city,object_type\n'
                    '0,a1,o1,2015-01-01,2015-12-31,N,12.5,1011,"Quay, ""old""\nside",HHB\n'
                    '1,a2,o1,2015-01-01,,Y,,1011,"",HHB\n'
                    '2,a3,o1,not a day,2015-12-31,N,1.0,1011,X,HHB\n',
        "telemetry": "1|2015-12-31T23:30:00Z|1.5|OK\n1|2016-01-01T00:10:00.500000Z||\n1|yesterday|2.0|OK\n",
        "weather": "obs_date;sun_hours;temperature;rain_hours\n2015-06-01;12,4;-3,5;\"\"\n2015-06-02;x;1,0;0,0\n",
    }
    for name, text in texts.items():
        (tmp_path / "text" / name).mkdir(parents=True)
        (tmp_path / "text" / name / "part.csv").write_text(text)
    return tmp_path


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_values_totals_and_lines_set_aside(spark, exports, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        totals = landing.land_text_exports(spark, f"{exports}/text", f"{exports}/tables").collect()
        aside = {n: [r[0] for r in landing.set_aside(spark, f"{exports}/tables/{n}").collect()] for n in ("readings", "telemetry")}
        rows = landing.land_export(spark, "readings", f"{exports}/text/readings", f"{exports}/again").orderBy("consumption_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {tuple(r) for r in totals} == {
        ("readings", 2015, 1, 0, 12.5), ("readings", None, 1, 2, 0.0), ("telemetry", 2015, 1, 0, 1.5), ("telemetry", 2016, 1, 2, 0.0), ("weather", 2015, 2, 2, -2.5)}
    assert len(aside["readings"]) == 1 and "not a day" in aside["readings"][0]
    assert len(aside["telemetry"]) == 1 and "yesterday" in aside["telemetry"][0]
    assert [(r.city, r.end_date) for r in rows] == [('Quay, "old"\nside', dt.date(2015, 12, 31)), ("", None)]
