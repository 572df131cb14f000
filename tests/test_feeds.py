"""Feed validation, explosion into raw rows, and message decoding on hand-built documents."""

import json
import os

from dockstat.plans.ingest import STATUS_FIELDS
from dockstat.schemas import FEED_MESSAGES, FEED_SNAPSHOTS
from dockstat.sources import feeds as Fd
from dockstat.sources import messages as M
from dockstat.streaming.ingest import read_loaded, start_message_ingest

STATUS_URL = "https://example.invalid/gbfs/station_status.json"
INFO_URL = "https://example.invalid/gbfs/station_information.json"

# Made-up feed documents for the tests.
STATUS_DOC = {
    "last_updated": 1700000000,
    "ttl": 60,
    "data": {
        "stations": [
            {"station_id": 8107, "num_bikes_available": 11, "num_bikes_available_types": [{"mechanical": 7}, {"ebike": 4}],
             "num_docks_available": 22, "is_installed": 1, "is_returning": 1, "is_renting": 1, "last_reported": 1699999940},
            {"station_id": "9254", "num_bikes_available": None, "is_installed": True, "is_returning": False},
            {"station_id": "", "num_bikes_available": 1},
            {"station_id": None},
            {"num_bikes_available": 3},
        ]
    },
}
INFO_DOC = {
    "last_updated": 1700000000,
    "data": {"stations": [
        {"station_id": "8107", "name": "Quai des Tilleuls", "lat": 48.8312, "lon": 2.4051, "capacity": 33,
         "stationCode": "70219", "rental_methods": ["CREDITCARD"], "station_type": "x"},
        {"station_id": 9254, "name": " Place  Haute ", "rental_methods": ["CREDITCARD", "KEY"]},
    ]},
}


def snapshots(spark, docs):
    return spark.createDataFrame(docs, FEED_SNAPSHOTS)


def test_reject_reasons(spark):
    # Made-up fetches for the test, including deliberately broken bodies.
    docs = [
        (STATUS_URL, None, 1, None),
        (STATUS_URL, 500, 2, "<html>oops</html>"),
        (STATUS_URL, 429, 3, "{}"),
        (STATUS_URL, 200, 4, "<html>not json</html>"),
        (STATUS_URL, 200, 5, '{"data": {"stations": [1'),
        (STATUS_URL, 200, 6, '{"error": "quota"}'),
        (STATUS_URL, 200, 7, '{"data": "none"}'),
        (STATUS_URL, 200, 8, '{"data": {"other": []}}'),
        (STATUS_URL, 200, 9, '{"data": {"stations": {"a": 1}}}'),
        (STATUS_URL, 200, 10, '{"last_updated": 7, "data": {"stations": []}}'),
        (INFO_URL, 200, 11, json.dumps(INFO_DOC)),
        (STATUS_URL, 200, 12, '{"data": {"stations": []}} trailing'),
        (STATUS_URL, 200, 13, "[1, 2]"),
        (STATUS_URL, 200, 14, '{"data": {"stations": []}}}'),
        (STATUS_URL, 200, 15, '{"data": {"stations": []}}} junk <html>'),
        (STATUS_URL, 200, 16, '{"data": {"stations": []}},"b":1'),
        (STATUS_URL, 200, 17, "{'data': {'stations': []}}"),
        (STATUS_URL, 200, 18, '{"data": "{\\"stations\\": []}"}'),
        (STATUS_URL, 200, 19, '{"data": {"stations": "[1]"}}'),
        (STATUS_URL, 200, 20, '{"data": {"stations": []}}]'),
    ]
    got = {r["fetched_at"]: r for r in Fd.validate_feed(snapshots(spark, docs)).select(*Fd.VALIDATION_COLUMNS).collect()}
    reasons = {k: got[k]["reject_reason"] for k in got}
    assert reasons == {
        1: "transport_error", 2: "http_status", 3: "http_status", 4: "bad_json", 5: "bad_json",
        6: "no_data", 7: "no_data", 8: "no_stations", 9: "no_stations", 10: None, 11: None,
        12: "bad_json", 13: "bad_json", 14: "bad_json", 15: "bad_json", 16: "bad_json", 17: "bad_json",
        18: "no_data", 19: "no_stations", 20: "bad_json",
    }
    assert got[10]["accepted"] and got[10]["station_count"] == 0 and got[10]["last_updated"] == 7
    assert got[11]["kind"] == "information" and got[11]["station_count"] == 2
    assert got[8]["station_count"] == 0 and got[8]["last_updated"] is None


def test_feed_health_is_looser(spark):
    docs = [(STATUS_URL, 200, 1, "[1, 2]"), (STATUS_URL, 200, 2, "oops"), (STATUS_URL, None, 3, None),
            (STATUS_URL, 200, 4, json.dumps(STATUS_DOC)), (STATUS_URL, 503, 5, "{}"),
            (STATUS_URL, 200, 6, "NaN"), (STATUS_URL, 200, 7, "null"), (STATUS_URL, 200, 8, "1] 2")]
    got = {r["fetched_at"]: (r["healthy"], r["station_count"]) for r in Fd.feed_health(snapshots(spark, docs)).collect()}
    assert got == {1: (True, 0), 2: (False, 0), 3: (False, 0), 4: (True, 5), 5: (False, 0), 6: (False, 0), 7: (True, 0), 8: (False, 0)}


def test_status_explode_defaults(spark):
    docs = [(STATUS_URL, 200, 1700000300, json.dumps(STATUS_DOC))] * 2
    rows = Fd.explode_status_feed(Fd.validate_feed(snapshots(spark, docs))).collect()
    assert len(rows) == 4  # two kept entries, document landed twice
    by_id = {r["station_id"]: r for r in rows}
    a, b = by_id["8107"], by_id["9254"]
    assert json.loads(a["num_bikes_available_types"]) == [{"mechanical": 7}, {"ebike": 4}]
    assert (a["num_bikes_available"], a["num_docks_available"], a["is_renting"]) == (11, 22, 1)
    assert (b["num_bikes_available"], b["num_docks_available"], b["is_installed"], b["is_returning"]) == (0, 0, 1, 0)
    assert b["num_bikes_available_types"] == "[]"
    assert b["last_reported"] == 1700000000 and b["api_last_updated"] == 1700000000
    assert a["ingestion_timestamp"] == 1700000300 and a["raw_message"] == ""


def test_info_explode_keeps_text(spark):
    rows = Fd.explode_info_feed(Fd.validate_feed(snapshots(spark, [(INFO_URL, 200, 5, json.dumps(INFO_DOC))]))).collect()
    by_id = {r["station_id"]: r for r in rows}
    assert by_id["9254"]["name"] == " Place  Haute "
    assert (by_id["9254"]["lat"], by_id["9254"]["capacity"], by_id["9254"]["stationCode"]) == (0.0, 0, "")
    assert json.loads(by_id["8107"]["rental_methods"]) == ["CREDITCARD"]


def test_message_decode_route_and_load(spark):
    import datetime as dt

    ts = dt.datetime(2024, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc)
    full = {"station_id": "7", "num_bikes_available": 2, "num_bikes_available_types": [{"mechanical": 2, "ebike": 0}],
            "num_docks_available": 8, "is_installed": 1, "is_returning": 1, "is_renting": 1,
            "last_reported": 1709632000, "ingestion_timestamp": 1709632100, "api_last_updated": 1709632050}
    as_text = dict(full, station_id="8", num_bikes_available_types='[{"mechanical": 1}]')
    # Made-up messages for the test, including deliberately corrupted values.
    rows = [
        ("station_status", 0, 0, b"7", json.dumps(full).encode(), ts),
        ("station_status", 0, 0, b"7", json.dumps(full).encode(), ts),  # redelivered copy
        ("station_status", 0, 1, b"9", json.dumps({"station_id": "9"}).encode(), ts),
        ("station_status", 1, 0, b"8", json.dumps(as_text).encode(), ts),
        ("station_status", 1, 1, b"x", b"\xff\xfe not utf8", ts),
        ("station_status", 1, 2, b"x", b'{"station_id": "1", "num_bikes', ts),
        ("station_status", 1, 3, None, json.dumps({"station_id": ""}).encode(), ts),
        ("system_alerts", 0, 0, None, b'{"alert": 1}', ts),
    ]
    msgs = spark.createDataFrame(rows, FEED_MESSAGES)
    counts = {r["topic"]: r for r in M.decode_route_counts(msgs).collect()}
    assert (counts["station_status"]["messages"], counts["station_status"]["decoded"], counts["station_status"]["malformed"]) == (6, 4, 2)
    assert counts["system_alerts"]["routed"] is False
    raw = {r["station_id"]: r for r in M.to_raw_status(M.distinct_messages(msgs)).collect()}
    assert sorted(raw) == ["7", "8", "9"]
    assert raw["9"]["ingestion_timestamp"] == int(ts.timestamp()) and raw["9"]["last_reported"] == 0
    assert json.loads(raw["8"]["num_bikes_available_types"]) == [{"mechanical": 1}]
    bad = M.quarantine(M.distinct_messages(msgs), "station_status").select("offset", "reason").collect()
    assert sorted((r["offset"], r["reason"]) for r in bad) == [(1, "not_utf8"), (2, "not_json_object")]


def test_produced_messages_load_again(spark, tmp_dir):
    docs = [(STATUS_URL, 200, 1700000300, json.dumps(STATUS_DOC))]
    status = Fd.explode_status_feed(Fd.validate_feed(snapshots(spark, docs)))
    msgs = M.encode_messages(status, M.STATUS_TOPIC, STATUS_FIELDS, ["num_bikes_available_types"])
    decoded = [json.loads(bytes(r["value"]).decode()) for r in msgs.collect()]
    first = next(d for d in decoded if d["station_id"] == "8107")
    assert first["num_bikes_available_types"] == [{"mechanical": 7}, {"ebike": 4}]
    folder, loaded = os.path.join(tmp_dir, "topics"), os.path.join(tmp_dir, "loaded")
    for copies in (1, 2):
        M.write_messages(msgs, folder)
        stream = M.read_messages(spark, folder)
        start_message_ingest(stream, loaded, os.path.join(tmp_dir, "checkpoint"))
        back = read_loaded(spark, loaded, "raw_station_status").select(status.columns).drop("raw_message")
        assert sorted(map(str, back.collect())) == sorted(copies * list(map(str, status.drop("raw_message").collect())))
