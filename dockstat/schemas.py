"""Explicit schemas of the stored tables and of the landed inputs.

Tables are read with these schemas rather than inferred, so a scan projects
only what a query needs and types never drift between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _DT, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_STATION_STATUS = _struct(
    ("station_id", _S), ("num_bikes_available", _I), ("num_bikes_available_types", _S),
    ("num_docks_available", _I), ("is_installed", _I), ("is_returning", _I), ("is_renting", _I),
    ("last_reported", _L), ("ingestion_timestamp", _L), ("api_last_updated", _L),
    ("ingestion_date", _DT), ("raw_message", _S),
)

RAW_STATION_INFO = _struct(
    ("station_id", _S), ("stationCode", _S), ("name", _S), ("lat", _D), ("lon", _D),
    ("capacity", _I), ("rental_methods", _S), ("ingestion_timestamp", _L),
    ("api_last_updated", _L), ("ingestion_date", _DT), ("raw_message", _S),
)

DIM_STATIONS = _struct(
    ("station_key", _L), ("station_id", _S), ("stationCode", _S), ("name", _S), ("lat", _D),
    ("lon", _D), ("capacity", _I), ("has_creditcard", _I), ("arrondissement", _S),
    ("quartier", _S), ("valid_from", _TS), ("valid_to", _TS), ("is_current", _I),
    ("created_at", _TS), ("updated_at", _TS),
)

FACT_STATION_AVAILABILITY = _struct(
    ("station_id", _S), ("measurement_time", _TS), ("measurement_date", _DT), ("hour", _I),
    ("day_of_week", _I), ("is_weekend", _I), ("num_bikes_available", _I),
    ("num_bikes_mechanical", _I), ("num_bikes_electric", _I), ("num_docks_available", _I),
    ("num_docks_total", _I), ("occupancy_rate", _D), ("availability_rate", _D),
    ("is_installed", _I), ("is_renting", _I), ("is_returning", _I), ("is_operational", _I),
    ("is_empty", _I), ("is_full", _I), ("is_critical", _I), ("last_reported", _L),
    ("ingestion_timestamp", _L),
)

FEED_SNAPSHOTS = _struct(("url", _S), ("http_status", _I), ("fetched_at", _L), ("body", _S))

FEED_MESSAGES = _struct(
    ("topic", _S), ("partition", _I), ("offset", _L), ("key", T.BinaryType()),
    ("value", T.BinaryType()), ("timestamp", _TS),
)

_LABELS = T.MapType(_S, _S, True)
PIPELINE_EVENTS = _struct(("ts", _TS), ("metric", _S), ("labels", _LABELS), ("value", _D))
METRIC_SAMPLES = _struct(("ts", _TS), ("metric", _S), ("labels", _LABELS), ("value", _D))

ZONES = _struct(
    ("zone_id", _L), ("arrondissement", _S), ("quartier", _S), ("lat_min", _D),
    ("lat_max", _D), ("lon_min", _D), ("lon_max", _D),
)

# Every table a data folder holds, by name.
TABLES = {
    "raw_station_status": RAW_STATION_STATUS,
    "raw_station_info": RAW_STATION_INFO,
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_messages": FEED_MESSAGES,
    "pipeline_events": PIPELINE_EVENTS,
    "metric_samples": METRIC_SAMPLES,
    "zones": ZONES,
}

STATUS_COLUMNS = RAW_STATION_STATUS.fieldNames()
INFO_COLUMNS = RAW_STATION_INFO.fieldNames()
FACT_COLUMNS = FACT_STATION_AVAILABILITY.fieldNames()
