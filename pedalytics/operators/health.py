"""Feed health: failure and backlog alerts, reliability, freshness, summaries.

The alert operators are state machines over each feed's outcomes in poll
order.  In batch they are evaluated as ordered scans in two levels: window
functions within a (system, feed, UTC day) segment, and a carry-in per
segment computed over the much shorter list of segments.  No task ever
holds a feed's whole history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators.common import with_zone

FEED_KEYS = ["system", "feed"]
_ROWS_TO_HERE = (Window.unboundedPreceding, Window.currentRow)
_ROWS_BEFORE = (Window.unboundedPreceding, -1)


def _segment(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("_seg", F.date_trunc("day", F.col(ts)))


def failure_runs(outcomes: DataFrame) -> DataFrame:
    """Outcomes with ok not NULL, each with ``run``: the number of
    consecutive failures ending at it (0 for a success), and ``prev_run``:
    the same for the feed's previous outcome (0 for its first)."""
    rows = _segment(outcomes.where(F.col("ok").isNotNull()), "polled_at")
    in_seg = Window.partitionBy(*FEED_KEYS, "_seg").orderBy("polled_at")
    ok_int = F.col("ok").cast("int")
    rows = rows.withColumn("_oks", F.sum(ok_int).over(in_seg.rowsBetween(*_ROWS_TO_HERE)))
    # failures since the last success inside the segment
    since = Window.partitionBy(*FEED_KEYS, "_seg", "_oks").orderBy("polled_at").rowsBetween(*_ROWS_TO_HERE)
    rows = rows.withColumn("_local", F.sum(1 - ok_int).over(since))
    seg = rows.groupBy(*FEED_KEYS, "_seg").agg(
        F.count("*").alias("_n"),
        F.max(ok_int).alias("_any_ok"),
        F.max_by(F.col("_local"), F.col("polled_at")).alias("_trailing"),
    )
    across = Window.partitionBy(*FEED_KEYS).orderBy("_seg")
    # carry-in = trailing failures of the last segment with a success, plus
    # all rows of the failure-only segments after it
    seg = seg.withColumn("_break", F.when(F.col("_any_ok") == 1, F.col("_seg")))
    seg = seg.withColumn("_last_break", F.last("_break", ignorenulls=True).over(across.rowsBetween(*_ROWS_BEFORE)))
    seg = seg.withColumn("_cum_n", F.sum("_n").over(across.rowsBetween(*_ROWS_TO_HERE)))
    breaks = seg.where(F.col("_any_ok") == 1).select(
        *FEED_KEYS, F.col("_seg").alias("_last_break"), F.col("_trailing").alias("_break_trailing"),
        F.col("_cum_n").alias("_break_cum_n"),
    )
    seg = seg.join(breaks, [*FEED_KEYS, "_last_break"], "left").select(
        *FEED_KEYS, "_seg",
        (F.coalesce("_break_trailing", F.lit(0))
         + (F.col("_cum_n") - F.col("_n")) - F.coalesce("_break_cum_n", F.lit(0))).alias("_carry"),
    )
    rows = rows.join(seg, [*FEED_KEYS, "_seg"], "inner")
    run = F.when(F.col("_oks") == 0, F.col("_local") + F.col("_carry")).otherwise(F.col("_local"))
    rows = rows.withColumn("run", run.cast("int"))
    rows = rows.withColumn("prev_run", F.coalesce(F.lag("run").over(in_seg), F.col("_carry")).cast("int"))
    return rows.drop("_seg", "_oks", "_local", "_carry")


def feed_failure_alerts(outcomes: DataFrame, threshold: int = 5) -> DataFrame:
    """``FAILURE`` when a feed's consecutive failures reach ``threshold``
    (once per run, with that row's error), ``RECOVERED`` at the first success
    after it with the length of the run that ended."""
    runs = failure_runs(outcomes)
    failure = (~F.col("ok")) & (F.col("run") == threshold)
    recovered = F.col("ok") & (F.col("prev_run") >= threshold)
    return runs.where(failure | recovered).select(
        *FEED_KEYS, "polled_at",
        F.when(failure, F.lit("FAILURE")).otherwise(F.lit("RECOVERED")).alias("event"),
        F.when(failure, F.lit(threshold)).otherwise(F.col("prev_run")).cast("int").alias("failures"),
        F.when(failure, F.col("error")).alias("error"),
    )


def backlog_states(outcomes: DataFrame) -> DataFrame:
    """Outcomes with ok and cap_dropped set, each with ``latched`` (the
    backlog latch after the row) and ``was_latched`` (before it).  Over 1
    sets the latch, exactly 1 holds it, 0 clears it."""
    rows = _segment(outcomes.where(F.col("ok").isNotNull() & F.col("cap_dropped").isNotNull()), "polled_at")
    signal = F.when(F.col("cap_dropped") > 1, F.lit(True)).when(F.col("cap_dropped") == 0, F.lit(False))
    rows = rows.withColumn("_signal", signal)
    in_seg = Window.partitionBy(*FEED_KEYS, "_seg").orderBy("polled_at")
    rows = rows.withColumn("_local", F.last("_signal", ignorenulls=True).over(in_seg.rowsBetween(*_ROWS_TO_HERE)))
    seg = rows.groupBy(*FEED_KEYS, "_seg").agg(
        F.max_by(F.col("_signal"), F.when(F.col("_signal").isNotNull(), F.col("polled_at"))).alias("_last")
    )
    across = Window.partitionBy(*FEED_KEYS).orderBy("_seg").rowsBetween(*_ROWS_BEFORE)
    seg = seg.select(*FEED_KEYS, "_seg", F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    rows = rows.join(seg, [*FEED_KEYS, "_seg"], "inner")
    latched = F.coalesce(F.col("_local"), F.col("_carry"), F.lit(False))
    rows = rows.withColumn("latched", latched)
    rows = rows.withColumn("was_latched", F.coalesce(F.lag("latched").over(in_seg), F.col("_carry"), F.lit(False)))
    return rows.drop("_seg", "_signal", "_local", "_carry")


def backlog_alerts(outcomes: DataFrame) -> DataFrame:
    """``BACKLOG`` where the latch goes from clear to set, ``RECOVERED``
    where it goes from set to clear, with that row's cap_dropped."""
    states = backlog_states(outcomes)
    return states.where(F.col("latched") != F.col("was_latched")).select(
        *FEED_KEYS, "polled_at",
        F.when(F.col("latched"), F.lit("BACKLOG")).otherwise(F.lit("RECOVERED")).alias("event"),
        F.col("cap_dropped").cast("int"),
    )


def feed_reliability_daily(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per system, feed and local day: polls attempted, failures, untracked
    polls and the largest backlog."""
    rows = with_zone(outcomes, registry)
    return rows.groupBy("system", "feed", timeutil.day_start("polled_at", "tz").alias("datetime")).agg(
        F.count("ok").alias("polls"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.count_if(F.col("ok").isNull()).alias("untracked"),
        F.max("cap_dropped").cast("int").alias("max_cap_dropped"),
    )


def feed_summary(hourly: DataFrame) -> DataFrame:
    """Per system and feed: first and last bucket, and trips and returns
    from 24 hours before the last bucket up to it (inclusive, so up to 25
    hourly buckets).  Anchored on the data, never on the clock."""
    bounds = hourly.groupBy(*FEED_KEYS).agg(
        F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour")
    )
    recent = (
        hourly.join(F.broadcast(bounds), FEED_KEYS, "inner")
        .where(F.col("datetime") >= F.col("last_hour") - F.expr("INTERVAL 24 HOURS"))
        .groupBy(*FEED_KEYS)
        .agg(F.sum("trips").cast("long").alias("trips_24h"), F.sum("returns").cast("long").alias("returns_24h"))
    )
    return bounds.join(recent, FEED_KEYS, "left").select(
        *FEED_KEYS, "first_hour", "last_hour",
        F.coalesce("trips_24h", F.lit(0)).cast("long").alias("trips_24h"),
        F.coalesce("returns_24h", F.lit(0)).cast("long").alias("returns_24h"),
    )


def station_counts(stations: DataFrame) -> DataFrame:
    """Active and total stations per system."""
    return stations.groupBy("system").agg(
        F.count_if(F.col("active") == F.lit(True)).alias("active_stations"),
        F.count("*").alias("total_stations"),
    )


def latest_updates(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every registered system with its last successful poll (or NULL)."""
    last_ok = outcomes.where(F.col("ok") == F.lit(True)).groupBy("system").agg(
        F.max("polled_at").alias("latest_update")
    )
    return registry.select(F.col("name").alias("system")).join(last_ok, "system", "left")


def _age(as_of: _dt.datetime):
    """Seconds, with their fraction, since the latest update."""
    return (F.unix_micros(timeutil.instant(as_of)) - F.unix_micros(F.col("latest_update"))) / 1_000_000


def system_freshness(
    registry: DataFrame, outcomes: DataFrame, as_of: _dt.datetime, threshold_minutes: int = 15
) -> DataFrame:
    """Stale when the last successful poll is strictly more than the
    threshold before ``as_of``, or unknown; the fleet is active when any
    system is fresh."""
    systems = latest_updates(registry, outcomes).withColumn(
        "stale", F.col("latest_update").isNull() | (_age(as_of) > threshold_minutes * 60)
    )
    fleet = systems.agg(
        F.coalesce(F.bool_or(~F.col("stale")), F.lit(False)).alias("fleet_active"),
        F.max("latest_update").alias("newest_update"),
    )
    return systems.join(fleet).select("system", "latest_update", "stale", "fleet_active", "newest_update")


def system_report(
    registry: DataFrame,
    outcomes: DataFrame,
    hourly: DataFrame,
    stations: DataFrame,
    as_of: _dt.datetime,
    stale_minutes: int = 60,
) -> DataFrame:
    """One health row per registered system: data age in whole minutes,
    staleness (an unknown age is not stale), data range, station counts
    and the last-24-hour activity of each feed."""
    base = latest_updates(registry, outcomes).withColumn("age_minutes", F.floor(_age(as_of) / 60).cast("long"))
    ranges = hourly.groupBy("system").agg(
        F.min("datetime").alias("tracking_start"), F.max("datetime").alias("tracking_end")
    )
    summary = feed_summary(hourly)
    per_feed = summary.groupBy("system").pivot("feed", ["station", "free_bike"]).agg(
        F.first("trips_24h").alias("trips_24h"), F.first("returns_24h").alias("returns_24h")
    )
    counts = station_counts(stations)
    out = base.join(ranges, "system", "left").join(counts, "system", "left").join(per_feed, "system", "left")
    return out.select(
        "system", "latest_update", "age_minutes",
        F.coalesce(F.col("age_minutes") > stale_minutes, F.lit(False)).alias("stale"),
        "tracking_start", "tracking_end",
        F.coalesce("active_stations", F.lit(0)).cast("long").alias("active_stations"),
        F.coalesce("total_stations", F.lit(0)).cast("long").alias("total_stations"),
        F.col("station_trips_24h").cast("long"), F.col("station_returns_24h").cast("long"),
        F.col("free_bike_trips_24h").cast("long"), F.col("free_bike_returns_24h").cast("long"),
    )
