"""Daily trips expected from earlier weeks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators.common import sum_long, with_zone


def forecast_daily_trips(
    hourly: DataFrame, registry: DataFrame, first: _dt.date, days: int, weeks: int = 8
) -> DataFrame:
    """For ``days`` dates from ``first`` on, each system's trips and the number
    predicted from the time before: the mean of the same weekday over the last
    ``weeks`` weeks, or since the system's first row if that is later.  A date
    without rows has no trips.

    Systems without rows before ``first`` have nothing to learn from and get no rows.
    """
    start = F.lit(first)
    daily = (
        with_zone(hourly.select("system", "datetime", "trips"), registry)
        .groupBy("system", F.to_date(timeutil.local_wall("datetime", "tz")).alias("day"))
        .agg(sum_long("trips"))
    )
    known = daily.where(F.col("day") < start)
    ages = known.groupBy("system").agg(F.least(F.date_diff(start, F.min("day")), F.lit(7 * weeks)).alias("_days"))
    back = F.pmod(F.weekday(start) - F.col("weekday") - 1, F.lit(7)) + 1  # days since that weekday
    usual = (
        known.where(F.col("day") >= F.date_sub(start, 7 * weeks))
        .groupBy("system", F.weekday("day").alias("weekday"))
        .agg(sum_long("trips")).join(ages, "system")
        .select("system", "weekday", (F.col("trips") / (F.floor((F.col("_days") - back) / 7) + 1)).alias("predicted"))
    )
    dates = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    asked = known.select("system").distinct().select("system", dates.alias("day")).withColumn("weekday", F.weekday("day"))
    return (
        asked.join(daily, ["system", "day"], "left")
        .join(usual, ["system", "weekday"], "left")
        .select(
            "system", "day", F.coalesce("trips", F.lit(0)).cast("long").alias("actual"),
            F.coalesce("predicted", F.lit(0.0)).alias("predicted"),
        )
    )
