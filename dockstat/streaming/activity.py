"""Activity over the last days, kept current from one small summary per day.

A day's summary holds its number of readings, a sketch of its stations and a
sketch of its occupancy rates. Sketches merge, so any range of days is answered
from its summaries, and no reading is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.timeutil import utc_date
from dockstat.operators.facts import status_to_fact
from dockstat.sources.tables import path_exists
from dockstat.streaming.runner import batch_partition, run, write_batch

#: 2 ** 14 registers: distinct counts have a standard error of 0.8 %.
STATION_SKETCH = 14
#: The rank of a quantile is off by about 0.25 % of the readings at most.
RATE_SKETCH = 2000
DAYS = (7, 30)
SUMMARY_SCHEMA = "readings long, stations binary, rates binary, batch_id long, date date, slot int"


def day_summaries(raw: DataFrame) -> DataFrame:
    """One summary per UTC ingestion day of raw status rows."""
    # The sketch skips empty texts, so every id gets a first character.
    station = F.concat(F.lit("="), F.col("station_id"))
    return status_to_fact(raw).groupBy(utc_date(F.col("ingestion_timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg(station, STATION_SKETCH).alias("stations"),
        F.kll_sketch_agg_double("occupancy_rate", RATE_SKETCH).alias("rates"),
    )


def combine_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge the summaries that agree in ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("stations").alias("stations"), F.kll_merge_agg_double("rates", RATE_SKETCH).alias("rates")
    )


def read_summaries(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest summary of each day, or the newest of batches before ``before``.

    Safe beside a running stream: a batch replaces only the older of a day's two
    summaries, and a reader that has listed that one does without it.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "date date, readings long, stations binary, rates binary, slot int")
    stored = spark.read.schema(SUMMARY_SCHEMA).option("ignoreMissingFiles", before is None).parquet(path)
    if before is not None:
        stored = stored.filter(F.col("batch_id") < before)
    return stored.groupBy("date").agg(F.max_by(F.struct("readings", "stations", "rates", "slot"), "batch_id").alias("s")).select("date", "s.*")


def update_days(raw: DataFrame, batch_id: int, path: str) -> None:
    """Add a micro-batch's readings to the summaries of their days; other days stay as they are.

    A day has its summary in one of two slots. A batch merges its own part into
    the newest summary of earlier batches and writes the sum to the other slot.
    So a replayed batch starts from what it found the first time, and replaces
    its own result.
    """
    spark = raw.sparkSession
    new = day_summaries(raw).persist()
    try:
        dates = [row["date"] for row in new.select("date").distinct().collect()]
        if not dates:
            return
        stored = read_summaries(spark, path, batch_id).filter(F.col("date").isin(dates))
        every = new.withColumn("slot", F.lit(None).cast("int")).unionByName(stored)
        slots = every.groupBy("date").agg((1 - F.coalesce(F.max("slot"), F.lit(1))).alias("slot"))
        merged = combine_summaries(every, "date").join(slots, "date")
        write_batch(batch_partition(merged, batch_id), path, ["date", "slot"])
    finally:
        new.unpersist()


def start_activity_stream(raw_stream: DataFrame, path: str, checkpoint: str, trigger=None):
    """Keep the day summaries in ``path`` current as raw status rows arrive, late ones included."""
    return run(raw_stream.writeStream.foreachBatch(lambda batch, batch_id: update_days(batch, batch_id, path)), checkpoint, trigger)


def rolling_activity(summaries: DataFrame, days=DAYS) -> DataFrame:
    """Readings, stations and median occupancy of the last ``days`` days, for each day that has readings.

    A range covers its day and the calendar days before it. ``readings`` is
    exact; stations and median come from sketches. The median is a rate that occurs.
    """
    ranges = summaries.withColumn("days", F.explode(F.array(*map(F.lit, days))))
    shared = ranges.withColumn("date", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))))
    merged = combine_summaries(shared.join(summaries.select("date"), "date", "left_semi"), "date", "days")
    return merged.select(
        "date", "days", "readings", F.hll_sketch_estimate("stations").alias("approx_stations"),
        F.kll_sketch_get_quantile_double("rates", F.lit(0.5).cast("double")).alias("approx_median_occupancy"),
    )
