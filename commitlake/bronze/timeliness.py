"""Data freshness and event lateness metrics."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.bronze.ingest import DEFAULT_LOOKBACK, LookbackWindow
from commitlake.functions.time import HOUR, parse_event_time, time_bucket


def freshest_hour(
    events: DataFrame, now: dt.datetime, lookback: LookbackWindow = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each event type's latest hour with data in the lookback window and its event count.

    A type with no events in the window is reported as `no_data`, indicating a partly stalled feed.
    """
    current_hour = int(now.timestamp()) // HOUR
    in_lookback = F.col("hour").between(
        current_hour - lookback.farthest, current_hour - lookback.nearest
    )
    hourly_counts = (
        events.filter(F.col("type").isNotNull())
        .select("type", time_bucket(parse_event_time(), HOUR).alias("hour"))
        .groupBy("type", F.when(in_lookback, F.col("hour")).alias("hour"))
        .count()
    )
    return hourly_counts.groupBy("type").agg(
        F.timestamp_seconds(F.max("hour") * HOUR).alias("fresh_hour"),
        F.zeroifnull(F.max_by("count", "hour")).alias("event_count"),
        F.when(F.max("hour").isNull(), "no_data").otherwise("fresh").alias("status"),
    )


def compute_event_lateness(events: DataFrame) -> DataFrame:
    """Count events by the delay in hours between event time and first delivery.

    `covered_share` is the fraction of all events that a lookback of this length would capture.
    """
    deliveries = events.select(
        "id",
        time_bucket(parse_event_time(), HOUR).alias("happened"),
        time_bucket("dump_hour", HOUR).alias("delivered"),
    ).dropna()
    event_delays = deliveries.groupBy("id").agg(
        (F.min("delivered") - F.min("happened")).alias("delay_hours"),
        F.count("*").alias("deliveries"),
    )
    histogram = event_delays.groupBy("delay_hours").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"),
    )
    # An unpartitioned window is safe here: one row per hour of delay, regardless of event volume.
    cumulative_window = Window.orderBy("delay_hours")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    covered_share = F.sum("events").over(cumulative_window) / F.sum("events").over(
        total_window
    )
    return histogram.withColumn("covered_share", covered_share)
