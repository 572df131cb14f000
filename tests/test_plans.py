"""Physical plans: filters reach the Parquet scan, dimensions are broadcast, batch jobs stay in the JVM."""

import contextlib
import io
import os

import pytest

from dockstat.operators.facts import dedup_readings
from dockstat.plans import checks, layers, monitoring, reports
from dockstat.plans.common import facts


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_time_window_pushed_to_scan(spark, small):
    text = plan_text(layers.station_scores_job(spark, small))
    assert "PushedFilters: [IsNotNull(last_reported), GreaterThanOrEqual(last_reported," in text


def test_projection_pruned_at_scan(spark, small):
    text = plan_text(reports.readings_per_hour_job(spark, small))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("num_bikes_available_types" not in s for s in scan)


def test_dimension_joins_are_broadcast(spark, small):
    for df in (
        reports.facts_with_current_station_job(spark, small),
        reports.facts_with_station_version_job(spark, small),
        reports.status_with_station_info_job(spark, small),
        reports.capacity_rates_job(spark, small),
    ):
        text = plan_text(df)
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin" not in text


@pytest.mark.parametrize(
    "job",
    [
        layers.hourly_stats_job, layers.daily_stats_job, layers.station_summary_job, layers.build_dim_stations_job,
        reports.net_flow_job, reports.zone_demand_job, checks.quality_report_job, monitoring.counter_rate_job,
        monitoring.alert_api_down_job, monitoring.latency_quantiles_job,
    ],
)
def test_batch_jobs_run_without_python(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize("job", [monitoring.counter_rate_job, monitoring.alert_api_down_job])
def test_rates_hash_samples_instead_of_sorting_their_copies(spark, small, job):
    assert "SortAggregate" not in plan_text(job(spark, small))


def test_readings_are_dealt_out_before_repeats_are_sorted(spark, small):
    text = plan_text(dedup_readings(facts(spark, small)))
    tree = text[:text.index("\n\n")].splitlines()
    depth = {node: [i for i, line in enumerate(tree) if node in line] for node in ("SortAggregate", "Exchange")}
    assert len(depth["Exchange"]) == 1 and max(depth["SortAggregate"]) < depth["Exchange"][0]


def test_chunked_sequence_needs_one_large_exchange(spark, small):
    text = plan_text(reports.net_flow_job(spark, small))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    # Chunk window and chunk aggregate share one exchange on (station, date, hour chunk);
    # the others move only the small chunk and per-hour tables.
    assert any("chunk" in line for line in exchanges)
    assert sum("chunk" in line for line in exchanges) == 1
