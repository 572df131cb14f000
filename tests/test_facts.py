"""Facts, calendar fields, bike-type parsing, rates and flags on hand-built readings."""

import datetime as dt

import pytest

from dockstat.operators import aggregates as A
from dockstat.operators.facts import status_to_fact
from dockstat.schemas import RAW_STATION_STATUS

T0 = 1700000000  # 2023-11-14 22:13:20 UTC, a Tuesday


def raw_rows(spark, rows):
    """rows: (station_id, bikes, types_text, docks, installed, returning, renting, last_reported)."""
    full = [
        (sid, b, t, d, i, ret, ren, lr, lr + 20, lr + 10, dt.date(1970, 1, 1) + dt.timedelta(days=(lr + 20) // 86400), "")
        for sid, b, t, d, i, ret, ren, lr in rows
    ]
    return spark.createDataFrame(full, RAW_STATION_STATUS)


def test_hand_worked_facts(spark):
    rows = [
        ("mix", 7, '[{"mechanical":1},{"ebike":6}]', 21, 1, 1, 1, T0),
        ("shut", 0, '[{"mechanical":0},{"ebike":0}]', 13, 1, 1, 0, T0),
        ("off", 0, "[]", 0, 0, 1, 1, T0),
        ("p20", 16, "[]", 4, 1, 1, 1, T0),
        ("u20", 17, "[]", 3, 1, 1, 1, T0),
        ("ful", 20, "[]", 0, 1, 1, 1, T0),
    ]
    got = {r["station_id"]: r for r in status_to_fact(raw_rows(spark, rows)).collect()}
    expect = {
        "mix": (28, 0.25, 0.75, 0, 0, 0, 1),
        "shut": (13, 0.0, 1.0, 1, 0, 0, 0),
        "off": (0, 0.0, 0.0, 1, 1, 0, 1),
        "p20": (20, 0.8, 0.2, 0, 0, 0, 1),
        "u20": (20, 0.85, 0.15, 0, 0, 1, 1),
        "ful": (20, 1.0, 0.0, 0, 1, 1, 1),
    }
    for sid, (total, occ, avail, empty, full, critical, operational) in expect.items():
        r = got[sid]
        assert r["num_docks_total"] == total
        assert r["occupancy_rate"] == pytest.approx(occ)
        assert r["availability_rate"] == pytest.approx(avail)
        assert (r["is_empty"], r["is_full"], r["is_critical"], r["is_operational"]) == (empty, full, critical, operational)
    r = got["mix"]
    assert (r["num_bikes_mechanical"], r["num_bikes_electric"]) == (1, 6)
    assert (r["hour"], r["day_of_week"], r["is_weekend"]) == (22, 2, 0)
    assert r["measurement_date"] == dt.date(2023, 11, 14)


# Made-up bike-type texts for the test, including deliberately malformed ones.
@pytest.mark.parametrize(
    "text, mech, elec",
    [
        ('[{"mechanical":8,"ebike":4}]', 8, 4),
        ('[{"mechanical":3},{"ebike":2}]', 3, 2),
        ("[ {\"mechanical\" : 4 , \"ebike\": 2 } ]", 4, 2),
        ('[{"mechanical":"5","ebike":2}]', 0, 2),
        ('[{"mechanical":2.5,"ebike":1}]', 0, 1),
        ('{"mechanical":1,"ebike":1}', 0, 0),
        ('[{"mechanical":3,"ebike":2}] junk', 0, 0),
        ('["{\\"mechanical\\":4}"]', 0, 0),
        ('[{"other":{"mechanical":5}}]', 0, 0),
        ('["x",{"mechanical":6},7,{"ebike":1}]', 6, 1),
        ("[]", 0, 0),
        ("", 0, 0),
        ("null", 0, 0),
        ('[{"mechanical":3,"eb', 0, 0),
        (None, 0, 0),
    ],
)
def test_bike_type_shapes(spark, text, mech, elec):
    df = status_to_fact(raw_rows(spark, [("1", 9, text, 1, 1, 1, 1, T0)]))
    r = df.first()
    assert (r["num_bikes_mechanical"], r["num_bikes_electric"]) == (mech, elec)


def test_weekend_and_hour_edges(spark):
    sat = int(dt.datetime(2024, 3, 9, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    sun = sat + 1
    rows = [("a", 1, "[]", 1, 1, 1, 1, sat), ("b", 1, "[]", 1, 1, 1, 1, sun)]
    got = {r["station_id"]: r for r in status_to_fact(raw_rows(spark, rows)).collect()}
    assert (got["a"]["day_of_week"], got["a"]["is_weekend"], got["a"]["hour"]) == (6, 1, 23)
    assert (got["b"]["day_of_week"], got["b"]["is_weekend"], got["b"]["hour"]) == (7, 1, 0)
    assert got["b"]["measurement_date"] == dt.date(2024, 3, 10)


def test_facts_do_not_depend_on_session_time_zone(spark):
    rows = [("a", 1, "[]", 1, 1, 1, 1, T0)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        r = status_to_fact(raw_rows(spark, rows)).select("hour", "measurement_date", "day_of_week").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["hour"], r["measurement_date"], r["day_of_week"]) == (22, dt.date(2023, 11, 14), 2)


def test_hourly_even_median_and_hour_boundary(spark):
    base = 1709856000  # 2024-03-08 00:00:00 UTC
    rows = [("s", b, "[]", 10, 1, 1, 1, base + 60 * i) for i, b in enumerate([1, 2, 3, 4])]
    rows.append(("s", 9, "[]", 10, 1, 1, 1, base - 1))  # 23:59:59 the day before
    hourly = {r["hour"]: r for r in A.hourly_stats(status_to_fact(raw_rows(spark, rows))).collect()}
    assert hourly[0]["median_bikes_available"] == 2.5
    assert hourly[0]["nb_measurements"] == 4
    assert hourly[23]["nb_measurements"] == 1
    assert hourly[23]["date"] == dt.date(2024, 3, 7)


def test_local_calendar_fields(spark):
    late = int(dt.datetime(2024, 3, 10, 23, 30, tzinfo=dt.timezone.utc).timestamp())  # Sunday 23:30 UTC
    summer = int(dt.datetime(2024, 7, 1, 22, 15, tzinfo=dt.timezone.utc).timestamp())
    rows = [("a", 1, "[]", 1, 1, 1, 1, late), ("b", 1, "[]", 1, 1, 1, 1, summer)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r["station_id"]: r for r in status_to_fact(raw_rows(spark, rows), tz="Europe/Paris").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    a, b = got["a"], got["b"]
    assert (a["measurement_date"], a["hour"], a["day_of_week"], a["is_weekend"]) == (dt.date(2024, 3, 11), 0, 1, 0)
    assert (b["measurement_date"], b["hour"], b["day_of_week"]) == (dt.date(2024, 7, 2), 0, 2)
    assert a["last_reported"] == late
