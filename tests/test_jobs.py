"""Jobs without an SQL statement, checked against exact computations and their stated laws."""

import bisect
import json
import os

import pytest
from pyspark.sql import functions as F

from dockstat.operators.facts import status_to_fact
from dockstat.operators.quality import QualityGateError
from dockstat.plans import checks, ingest, refresh, reports
from dockstat.sources.tables import current_version, read_table, replace_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_stations_per_day_within_five_percent(spark, small):
    got = {r["date"]: r for r in reports.approx_stations_per_day_job(spark, small).collect()}
    exact = {r["date"]: r for r in reports.status_count_by_day_job(spark, small).collect()}
    assert got.keys() == exact.keys()
    for d, r in got.items():
        assert r["nb_lignes"] == exact[d]["nb_lignes"]
        n = exact[d]["nb_stations_distinctes"]
        assert abs(r["approx_stations"] - n) <= 0.05 * n


def _rank_ok(values, v, target, n):
    """Some position of value v in sorted values lies within 0.01 n + 1 of target."""
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    return lo <= hi and (lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1))


def test_approx_hourly_median_rank_error(spark, small):
    fact = status_to_fact(read_table(spark, small, "raw_station_status"))
    hour = F.timestamp_seconds(F.unix_seconds("measurement_time") - F.pmod(F.unix_seconds("measurement_time"), F.lit(3600)))
    groups = {}
    for r in fact.select("station_id", hour.alias("h"), "num_bikes_available").collect():
        groups.setdefault((r["station_id"], r["h"]), []).append(r["num_bikes_available"])
    got = reports.approx_hourly_median_job(spark, small).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["station_id"], r["hour_timestamp"])])
        n = len(vals)
        assert r["nb_measurements"] == n
        assert _rank_ok(vals, r["approx_median_bikes"], n / 2, n)


def test_approx_daily_occupancy_quantiles_rank_error(spark, small):
    fact = status_to_fact(read_table(spark, small, "raw_station_status"))
    days = {}
    for r in fact.select("measurement_date", "occupancy_rate").collect():
        days.setdefault(r["measurement_date"], []).append(r["occupancy_rate"])
    got = reports.approx_daily_occupancy_quantiles_job(spark, small).collect()
    assert len(got) == 5 * len(days)
    for r in got:
        vals = sorted(days[r["measurement_date"]])
        n = len(vals)
        assert r["readings"] == n
        assert _rank_ok(vals, r["occupancy"], r["q"] * n, n)


def test_preview_rows_are_real_rows(spark, small):
    table = read_table(spark, small, "raw_station_status")
    rows = reports.preview_rows_job(spark, small, n=7).collect()
    assert len(rows) == 7
    assert table.join(spark.createDataFrame(rows, table.schema), table.columns, "left_semi").distinct().count() == len(set(rows))
    assert len(reports.preview_rows_job(spark, small, n=10**9).collect()) == table.count()


def test_encoded_messages_match_ingested_rows(spark, small):
    msgs = ingest.encode_feed_messages_job(spark, small).collect()
    status = ingest.ingest_status_snapshots_job(spark, small).collect()
    info = ingest.ingest_info_snapshots_job(spark, small).collect()
    by_topic = {"station_status": [], "station_information": []}
    for m in msgs:
        value = json.loads(bytes(m["value"]).decode("utf-8"))
        assert bytes(m["key"]).decode("utf-8") == value["station_id"]
        by_topic[m["topic"]].append(value)
    assert len(by_topic["station_status"]) == len(status)
    assert len(by_topic["station_information"]) == len(info)
    want = sorted((r["station_id"], r["num_bikes_available"], json.dumps(json.loads(r["num_bikes_available_types"]), sort_keys=True)) for r in status)
    have = sorted((v["station_id"], v["num_bikes_available"], json.dumps(v["num_bikes_available_types"], sort_keys=True)) for v in by_topic["station_status"])
    assert have == want


def test_refresh_run_reports_every_step(spark, small):
    steps = {r["step"]: r for r in refresh.refresh_run_job(spark, small).collect()}
    for s in ("feed_health", "ingest_snapshots", "drain_messages", "check_freshness", "check_station_coverage",
              "rebuild_summary", "count_raw_station_status", "count_agg_station_summary"):
        assert s in steps
    raw_rows = read_table(spark, small, "raw_station_status").count()
    new_rows = steps["ingest_snapshots"]["row_count"] + steps["drain_messages"]["row_count"]
    assert steps["count_raw_station_status"]["row_count"] == raw_rows + new_rows
    if steps["check_station_coverage"]["status"] != "passed":
        assert steps["rebuild_summary"]["status"] == "skipped"


def test_one_batch_load_equals_checkpointed_consumer(spark, small):
    from dockstat import schemas
    from dockstat.sources import messages as M

    msgs = read_table(spark, small, "feed_messages")
    batch = ingest.load_messages(msgs, spark, "raw_station_status", M.STATUS_TOPIC, M.to_raw_status, schemas.RAW_STATION_STATUS)
    consumer = ingest.load_raw_status_from_messages_job(spark, small)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, consumer.collect()))


def test_refresh_run_rebuilds_the_summary_behind_a_passing_gate(spark, small):
    latest = read_table(spark, small, "raw_station_status").agg(F.timestamp_seconds(F.max("ingestion_timestamp")).cast("string")).first()[0]
    steps = {r["step"]: r for r in refresh.refresh_run_job(spark, small, as_of=latest, min_stations=1).collect()}
    assert steps["rebuild_summary"]["status"] == "ok" and steps["count_agg_station_summary"]["row_count"] > 0
    # A reading that came by several ways is one fact.
    assert 0 < steps["count_fact_station_availability"]["row_count"] <= steps["count_raw_station_status"]["row_count"]


def test_a_failed_error_check_fails_the_run(spark, small):
    with pytest.raises(QualityGateError, match="station_coverage"):
        checks.quality_report_job(spark, small, min_stations=10**6, stop_on_error=True)


def test_a_failed_replacement_keeps_the_old_table(spark, tmp_dir):
    path = f"{tmp_dir}/summary"
    assert current_version(spark, path) is None
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).selectExpr("if(id < 4, id, raise_error('made to fail')) AS id"), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 3
    replace_table(spark.range(7), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 7
