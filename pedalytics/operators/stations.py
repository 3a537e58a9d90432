"""How long docked stations stand empty, and the page of a chosen set of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.operators.insights import station_totals
from pedalytics.operators.trips import by_place, listed_polls, readings


def station_empty_time(snapshots: DataFrame) -> DataFrame:
    """Per station: seconds with a known number of vehicles, seconds without
    any, and the longest stretch of those over consecutive polls.

    A station's number is the sum of its types' mean counts.  It holds until
    the system's next poll; a poll that lacks it ends a stretch.
    """
    polls, rows = listed_polls(snapshots)
    counts = readings(by_place(snapshots, rows=rows)).where("station_id is not null").groupBy("system", "station_id", "datetime").agg(
        F.sum("reading").alias("vehicles")
    )
    timed = counts.join(polls, ["system", "datetime"])
    micros = F.coalesce(F.unix_micros("next_poll") - F.unix_micros("datetime"), F.lit(0))
    timed = timed.withColumns({
        "observed": F.when(F.col("vehicles").isNotNull(), micros).otherwise(0),
        "empty": F.when(F.col("vehicles") <= 0, micros).otherwise(0),
    })
    history = Window.partitionBy("station_id", "system").orderBy("datetime")
    goes_on = (F.lag("empty").over(history) > 0) & (F.lag("next_poll").over(history) == F.col("datetime"))
    begins = F.when((F.col("empty") > 0) & ~F.coalesce(goes_on, F.lit(False)), 1).otherwise(0)
    stretches = (
        timed.withColumn("begins", begins)
        .withColumn("stretch", F.sum("begins").over(history))
        .groupBy("system", "station_id", "stretch")
        .agg(F.sum("observed").alias("observed"), F.sum("empty").alias("empty"))
    )
    return stretches.groupBy("system", "station_id").agg(
        (F.sum("observed") / 1e6).alias("observed_seconds"),
        (F.sum("empty") / 1e6).alias("empty_seconds"),
        (F.max("empty") / 1e6).alias("longest_empty_seconds"),
    )


def selected_stations_page(hourly: DataFrame, chosen: DataFrame) -> DataFrame:
    """Ranking and map markers of the ``chosen`` stations (rows of the station
    table) that had trips: rank, totals, label, position and marker size.
    Other stations change neither ranks nor sizes."""
    page = station_totals(hourly).where("trips > 0").join(
        chosen.select("system", "station_id", F.col("name").alias("label"), "lat", "lon"), ["system", "station_id"]
    )
    ranking = Window.partitionBy("system").orderBy(F.col("trips").desc(), "station_id")
    located = F.when(F.col("lat").isNotNull(), F.col("trips"))
    busiest = F.max(located).over(Window.partitionBy("system"))
    return page.select(
        "system", F.row_number().over(ranking).alias("rank"), "station_id", "label", "trips", "returns", "lat", "lon",
        (8.0 + 32.0 * located / busiest).alias("size"),
    )
