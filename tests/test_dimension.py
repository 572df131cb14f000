"""Type 2 station history, latest information, point-in-time lookups and zones."""

import datetime as dt

from pyspark.sql import functions as F

from dockstat.operators import dimensions as D
from dockstat.schemas import RAW_STATION_INFO, ZONES

DAY = 86400
T = 1709510400  # 2024-03-04 00:00:00 UTC


def info(spark, rows):
    full = [
        (sid, code, name, lat, lon, cap, methods, t, t, dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY), "")
        for sid, code, name, lat, lon, cap, methods, t in rows
    ]
    return spark.createDataFrame(full, RAW_STATION_INFO)


def test_name_changes_and_back_make_three_versions(spark):
    rows = [
        ("1", "c", "Gare", 1.0, 2.0, 20, '["CREDITCARD"]', T),
        ("1", "c", "Gare", 1.0, 2.0, 20, '["CREDITCARD"]', T),  # exact repeat
        ("1", "c", "Gare", 1.0, 2.0, 20, '["CREDITCARD"]', T + DAY),  # unchanged poll
        ("1", "c", "Gare bis", 1.0, 2.0, 20, '["CREDITCARD"]', T + 2 * DAY),
        ("1", "c", "Gare", 1.0, 2.0, 20, '["KEY", "CREDITCARD"]', T + 3 * DAY),
        ("1", "c", "Gare", 1.0, 2.0, 20, '["KEY"]', T + 4 * DAY),
        ("2", "d", "Pont", 0.0, 0.0, 0, "[]", T),
    ]
    dim = D.build_dim_stations(info(spark, rows), built_at="2024-03-11").orderBy("station_id", "valid_from").collect()
    one = [r for r in dim if r["station_id"] == "1"]
    assert [r["name"] for r in one] == ["Gare", "Gare bis", "Gare", "Gare"]
    assert [r["has_creditcard"] for r in one] == [1, 1, 1, 0]
    assert [r["is_current"] for r in one] == [0, 0, 0, 1]
    for a, b in zip(one, one[1:]):
        assert a["valid_to"] == b["valid_from"]
    assert one[-1]["valid_to"] == dt.datetime(2099, 12, 31)
    assert len({r["station_key"] for r in dim}) == len(dim)


def test_point_in_time_join(spark):
    rows = [("1", "c", "Old", 1.0, 2.0, 20, "[]", T), ("1", "c", "New", 1.0, 2.0, 25, "[]", T + DAY)]
    dim = D.build_dim_stations(info(spark, rows), built_at="2024-03-11")
    facts = spark.createDataFrame(
        [("1", dt.datetime(2024, 3, 3, 12)), ("1", dt.datetime(2024, 3, 4, 12)), ("1", dt.datetime(2024, 3, 5, 0)), ("9", dt.datetime(2024, 3, 4))],
        "station_id string, measurement_time timestamp",
    )
    got = sorted((r["measurement_time"], r["name"], r["capacity"]) for r in D.join_station_at_time(facts, dim).collect())
    assert [(n, c) for _, n, c in got] == [(None, None), (None, None), ("Old", 20), ("New", 25)]


def test_keep_latest_breaks_ties_by_row(spark):
    rows = [("1", "c", "A", 1.0, 2.0, 20, "[]", T), ("1", "c", "B", 1.0, 2.0, 20, "[]", T), ("1", "c", "Z", 1.0, 2.0, 20, "[]", T - 1)]
    got = D.keep_latest_info(info(spark, rows)).collect()
    assert len(got) == 1 and got[0]["name"] == "B"


def test_assign_zones_smallest_box(spark):
    rows = [("1", "c", "A", 45.72, 4.80, 20, "[]", T), ("2", "c", "B", 10.0, 10.0, 20, "[]", T),
            ("3", "c", "C", 45.705, 4.705, 20, "[]", T)]
    dim = D.build_dim_stations(info(spark, rows), built_at="2024-03-11")
    zones = spark.createDataFrame(
        [
            (1, "1er", None, 45.6, 45.9, 4.7, 4.9),
            (2, "1er", "Quartier ", 45.71, 45.73, 4.79, 4.81),
            (3, "Inversé", "x", 45.8, 45.7, 4.9, 4.7),
            (4, None, "Hors", 45.715, 45.725, 4.795, 4.805),
        ],
        ZONES,
    )
    got = {r["station_id"]: (r["zone_id"], r["arrondissement"], r["quartier"]) for r in D.assign_zones(dim, zones).collect()}
    assert got == {"1": (4, None, "Hors"), "2": (None, None, None), "3": (1, "1er", None)}
    by_grid = D.assign_zones(dim, zones, cell_deg=0.01, max_broadcast_rows=0).collect()
    assert {r["station_id"]: (r["zone_id"], r["arrondissement"], r["quartier"]) for r in by_grid} == got
    filled = D.dim_with_zones(dim, zones).filter(F.col("station_id") == "1").first()
    assert filled["quartier"] == "Hors"


def test_open_end_is_utc_whatever_the_session_zone(spark):
    rows = [("1", "c", "A", 1.0, 2.0, 20, "[]", T)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = D.build_dim_stations(info(spark, rows), built_at="2024-03-11").select(
            F.unix_seconds("valid_to").alias("end"), F.unix_seconds("valid_from").alias("start")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["end"] == int(dt.datetime(2099, 12, 31, tzinfo=dt.timezone.utc).timestamp())
    assert r["start"] == T
