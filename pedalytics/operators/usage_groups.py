"""Groups of stations that are used at the same hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators.common import with_zone

HOURS = 24
#: Each group starts with the stations that are busiest in one block of this many hours.
BLOCK = 4
#: Groups are settled when at most this share of the stations would change theirs.
SETTLED = 0.005


def station_profiles(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    """Per station, the share of its working-day trips, then of its returns, in each local hour.

    Stations without any use on working days have no profile.
    """
    wall = timeutil.local_wall("datetime", "tz")
    rows = (
        with_zone(hourly.where(F.col("station_id").isNotNull()), registry)
        .where(F.weekday(wall) < 5)
        .withColumn("hour", F.hour(wall))
    )
    in_hour = [
        F.coalesce(F.sum(F.when(F.col("hour") == hour, F.col(count))), F.lit(0)).cast("double")
        for count in ("trips", "returns") for hour in range(HOURS)
    ]
    used = rows.groupBy("system", "station_id").agg(
        F.array(*in_hour).alias("counts"), F.sum(F.col("trips") + F.col("returns")).alias("total")
    )
    shares = F.transform("counts", lambda n: n / F.col("total"))
    return used.where(F.col("total") > 0).select("system", "station_id", shares.alias("profile"))


def busiest_block(profile: Column) -> Column:
    """The number, from 1, of the block of hours with most use; the earliest of equals."""
    uses = [
        sum((profile[hour] + profile[hour + HOURS] for hour in range(start + 1, start + BLOCK)), profile[start] + profile[start + HOURS])
        for start in range(0, HOURS, BLOCK)
    ]
    return F.array_position(F.array(*uses), F.array_max(F.array(*uses))).cast("int")


def nearest_group(profile: Column, means: dict[int, list[float]]) -> Column:
    """The group whose mean is nearest."""
    return F.array_min(F.array(*[
        F.struct(distance(profile, F.array(*map(F.lit, mean))), F.lit(group).alias("usage_group")) for group, mean in sorted(means.items())
    ]))["usage_group"]


def distance(a: Column, b: Column) -> Column:
    """The Euclidean distance of two arrays."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def usage_groups(profiles: DataFrame) -> DataFrame:
    """Each station's group and its distance from the group's mean profile.

    Groups start as the stations with the same busiest block of hours. Then
    every station moves to the nearest mean until the groups are settled, which
    never makes them looser. ``profiles`` is read several times: give it stored.
    Only the means travel through the driver.
    """
    profile = F.col("profile")
    group = busiest_block(profile)
    while True:
        rows = profiles.groupBy(group.alias("usage_group")).agg(*[F.avg(profile[i]) for i in range(2 * HOURS)]).collect()
        means = {row[0]: list(row[1:]) for row in rows}
        if not means:
            break
        nearest = nearest_group(profile, means)
        moving, stations = profiles.agg(F.count_if(nearest != group), F.count("*")).first()
        if moving <= SETTLED * stations:
            break
        group = nearest
    placed = profiles.withColumn("usage_group", group)
    of_group = F.coalesce(*[F.when(F.col("usage_group") == g, F.array(*map(F.lit, mean))) for g, mean in means.items()],
                          F.array().cast("array<double>"))
    return placed.select("system", "station_id", "usage_group", distance(profile, of_group).alias("distance"))
