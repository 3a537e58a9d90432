"""Trip inference from availability snapshots.

A trip leaves a location when its vehicle count drops between a system's
consecutive polls, and a return arrives when it rises.  The delta of a
reading is taken against the same key's reading at the system's *next* poll;
if the key is missing there, the delta is 0 rather than a bridge to a later
reading.  Duplicate readings of a key in one poll are averaged first and the
difference is truncated toward zero.

Everything is keyed by ``system`` and works on many systems at once.  The
per-key ``lead`` is partitioned by (system, location, type), so no task ever
holds a whole system; the system's poll list is ordered in two levels (within
a day, then across days) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators.common import bounded_broadcast, sum_long, with_zone

STATION_KEYS = ("station_id", "vehicle_type_id")
LOCATION_KEYS = ("station_id", "_lat", "_lon", "vehicle_type_id")
#: Lists of up to so many polls go to all workers, else readings are shuffled to join them.
BROADCAST_POLLS = 3_000_000
#: A task takes about so many readings, however well they compress, so that its memory does not grow with the input.
READINGS_PER_TASK = 1_000_000


def next_poll_times(polls: DataFrame) -> DataFrame:
    """For distinct (system, datetime) polls, add ``next_poll``, the system's
    smallest poll after this one, and ``previous_poll``, its largest before
    (NULL if there is none).  The system's ``tz`` is kept if there is one.

    Ordered within UTC days first, then across the much shorter list of
    days, so no window partition grows with the length of the history.
    """
    columns = ["system", "datetime", *(["tz"] if "tz" in polls.columns else [])]
    polls = polls.select(*columns).distinct()
    day = F.date_trunc("day", F.col("datetime"))
    within = Window.partitionBy("system", "_day").orderBy("datetime")
    polls = polls.withColumn("_day", day).withColumns({"_next": F.lead("datetime").over(within), "_previous": F.lag("datetime").over(within)})
    days = polls.groupBy("system", "_day").agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    across = Window.partitionBy("system").orderBy("_day")
    days = days.select("system", "_day", F.lead("_first").over(across).alias("_day_after"), F.lag("_last").over(across).alias("_day_before"))
    return polls.join(days, ["system", "_day"], "inner").select(
        *columns, F.coalesce("_next", "_day_after").alias("next_poll"), F.coalesce("_previous", "_day_before").alias("previous_poll")
    )


def listed_polls(snapshots: DataFrame) -> tuple[DataFrame, int]:
    """:func:`next_poll_times`, ready to join with the readings of all polls,
    and the number of those readings."""
    sizes = snapshots.groupBy("system", "datetime").agg(F.count("*").alias("rows"))
    polls, rows = sizes.agg(F.count("*"), F.sum("rows")).first()
    timed = next_poll_times(snapshots)
    return F.broadcast(timed) if polls <= BROADCAST_POLLS else timed, rows or 0


def by_place(snapshots: DataFrame, keys=STATION_KEYS, rows: int | None = None) -> DataFrame:
    """The columns that trips are counted from, with all rows of a place in one
    partition.  Whatever is then grouped by place, also within polls or hours,
    needs no further shuffle.  ``rows``, if known, sets the number of partitions."""
    place = ["system", *(key for key in keys if key != "vehicle_type_id")]
    counted = snapshots.select("system", "datetime", *keys, "num_bikes_available")
    if rows is None:
        return counted.repartition(*place)
    cores = snapshots.sparkSession.sparkContext.defaultParallelism
    return counted.repartition(max(min(cores, rows // 10_000), rows // READINGS_PER_TASK, 1) + 1, *place)


def readings(snapshots: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Mean of the non-null counts per (system, datetime, *keys); NULL keys
    and ``""`` are distinct groups."""
    return snapshots.groupBy("system", "datetime", *keys).agg(
        F.avg("num_bikes_available").alias("reading")
    )


def snapshot_deltas(snapshots: DataFrame, keys=STATION_KEYS, polls: DataFrame | None = None) -> DataFrame:
    """Per reading: the averaged count, the system's next poll, the delta to
    the same key's reading there, and its split into trips and returns.

    ``polls`` (system, datetime, next_poll) limits the readings that get a row
    and says which poll follows; by default all do, in order of time.  If polls
    have a ``tz``, so does each row, with the local ``hour`` of its poll."""
    keys, rows = list(keys), None
    if polls is None:
        polls, rows = listed_polls(snapshots)
    local = ["tz", "hour"] if "tz" in polls.columns else []
    if local:  # there are far fewer polls than readings
        polls = polls.withColumn("hour", timeutil.hour_start("datetime", "tz"))
    # the place comes first: most rows differ there, which makes sorting quick
    following = Window.partitionBy(*keys, "system").orderBy("datetime")
    per_key = readings(by_place(snapshots, keys, rows), keys).withColumns({
        "_next_dt": F.lead("datetime").over(following), "_next_reading": F.lead("reading").over(following),
    }).join(polls, ["system", "datetime"], "inner")
    adjacent = (
        (F.col("_next_dt") == F.col("next_poll"))
        & F.col("reading").isNotNull()
        & F.col("_next_reading").isNotNull()
    )
    delta = F.when(adjacent, (F.col("reading") - F.col("_next_reading")).cast("long")).otherwise(F.lit(0).cast("long"))
    return per_key.select(
        "system", "datetime", *keys, "reading", "next_poll", *local,
        delta.alias("delta"),
        F.greatest(delta, F.lit(0)).cast("long").alias("trips"),
        F.greatest(-delta, F.lit(0)).cast("long").alias("returns"),
    )


def deltas_with_absent(snapshots: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Trips and returns per poll and key where a key that a poll lacks has no
    vehicles: one that leaves entirely counts as trips, one that appears as
    returns of the poll before.  Each row has the local ``hour`` of its poll.

    Only a key's readings before and after each other are compared, so no poll
    is paired with every key of the next.
    """
    keys = list(keys)
    snapshots = snapshots.where("num_bikes_available is not null")
    polls, rows = listed_polls(snapshots)
    polls = polls.withColumns({"hour": timeutil.hour_start("datetime", "tz"), "previous_hour": timeutil.hour_start("previous_poll", "tz")})
    in_order = Window.partitionBy(*keys, "system").orderBy("datetime")
    per_key = readings(by_place(snapshots, keys, rows), keys).withColumns({
        "_last_dt": F.lag("datetime").over(in_order),
        "_next_dt": F.lead("datetime").over(in_order), "_next_reading": F.lead("reading").over(in_order),
    }).join(polls, ["system", "datetime"])
    there_next = F.when(F.col("_next_dt") == F.col("next_poll"), F.col("_next_reading")).otherwise(0.0)
    delta = F.when(F.col("next_poll").isNotNull(), F.col("reading") - there_next).otherwise(0.0).cast("long")
    own = F.struct(F.col("datetime"), F.col("hour"), delta.alias("delta"))
    appeared = F.struct(F.col("previous_poll").alias("datetime"), F.col("previous_hour").alias("hour"), (-F.col("reading")).cast("long").alias("delta"))
    new = F.col("previous_poll").isNotNull() & ~F.col("_last_dt").eqNullSafe(F.col("previous_poll")) & (F.col("reading") >= 1)
    return per_key.select("system", *keys, F.inline(F.when(new, F.array(own, appeared)).otherwise(F.array(own)))).select(
        "system", "datetime", *keys, "hour",
        F.greatest("delta", F.lit(0)).cast("long").alias("trips"),
        F.greatest(-F.col("delta"), F.lit(0)).cast("long").alias("returns"),
    )


def station_trips(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly trips and returns per local hour, station and vehicle type.

    One row per (system, hour bucket, station_id, vehicle_type_id) with any
    reading in the bucket; zero rows stay.  Unregistered systems drop out.
    """
    located = with_zone(snapshots.select("system", "datetime", *STATION_KEYS, "num_bikes_available"), registry)
    return hourly_sum(snapshot_deltas(located), list(STATION_KEYS))


def hourly_sum(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Sum deltas per local ``hour`` and keys."""
    hours = deltas.select("system", F.col("hour").alias("datetime"), *keys, "trips", "returns")
    return hours.groupBy("system", "datetime", *keys).agg(sum_long("trips"), sum_long("returns"))


def choose_location_key(free_snapshots: DataFrame) -> DataFrame:
    """Per system: distinct positions (NULL coordinates count as a value),
    distinct station IDs (NULL counts as one value) and the chosen mode,
    ``coordinates`` when positions are strictly more than stations."""
    stats = free_snapshots.groupBy("system").agg(
        F.count_distinct(F.struct("lat", "lon")).alias("positions"),
        F.count_distinct(F.struct("station_id")).alias("stations"),
    )
    mode = F.when(F.col("positions") > F.col("stations"), F.lit("coordinates")).otherwise(F.lit("station"))
    return stats.select(
        "system", F.col("positions").cast("long"), F.col("stations").cast("long"), mode.alias("mode")
    )


def free_bike_trips(free_snapshots: DataFrame, registry: DataFrame, key: str = "auto", absent: str = "skip") -> DataFrame:
    """Hourly free-floating trips and returns per local hour, station and type.

    ``key`` is ``auto`` (chosen per system over the given input by
    :func:`choose_location_key`), ``coordinates`` or ``station``.  In
    coordinate mode the output station is NULL and all positions are summed;
    in station mode several positions of one station are averaged.

    ``absent`` says what a location means that a poll lacks: ``skip`` gives no
    trips there, ``zero`` counts it as empty (see :func:`deltas_with_absent`).
    """
    if absent not in ("skip", "zero"):
        raise ValueError(f"unknown rule for absent locations {absent!r}")
    snaps = with_zone(free_snapshots, registry)
    if key == "auto":
        modes = choose_location_key(snaps).select("system", "mode")
        snaps = snaps.join(bounded_broadcast(modes, of=registry), "system", "inner")
        by_coords = F.col("mode") == "coordinates"
    elif key in ("coordinates", "station"):
        by_coords = F.lit(key == "coordinates")
    else:
        raise ValueError(f"unknown location key {key!r}")
    keyed = at_locations(snaps, by_coords)
    deltas = snapshot_deltas(keyed, LOCATION_KEYS) if absent == "skip" else deltas_with_absent(keyed, LOCATION_KEYS)
    return hourly_sum(deltas, list(STATION_KEYS))


def at_locations(snapshots: DataFrame, by_coords: Column) -> DataFrame:
    """Free-floating snapshots (with their zone) keyed by position where
    ``by_coords`` holds, else by station; the other key is NULL."""
    return snapshots.select(
        "system", "tz", "datetime",
        F.when(~by_coords, F.col("station_id")).alias("station_id"),
        F.when(by_coords, F.col("lat")).alias("_lat"),
        F.when(by_coords, F.col("lon")).alias("_lon"),
        "vehicle_type_id", "num_bikes_available",
    )


def rollup(hourly: DataFrame, registry: DataFrame, unit: str = "day", keys=STATION_KEYS) -> DataFrame:
    """Sum hourly rows per local day (or month, year), keys kept; the bucket
    is the UTC instant of its local midnight, so days have 23 to 25 hours."""
    keys = list(keys)
    return (
        with_zone(hourly, registry)
        .withColumn("datetime", timeutil.period_start("datetime", "tz", unit))
        .groupBy("system", "datetime", *keys)
        .agg(sum_long("trips"), sum_long("returns"))
    )


def cap_snapshots(snapshots: DataFrame, max_polls: int) -> DataFrame:
    """Keep every row of each system's newest ``max_polls`` distinct polls,
    with ``dropped_polls``: how many older polls fall over the cap."""
    polls = snapshots.select("system", "datetime").distinct()
    newest = Window.partitionBy("system").orderBy(F.col("datetime").desc())
    # rank filters like this one are planned as a per-partition top-k
    # (WindowGroupLimit) before the shuffle, so only max_polls rows per system
    # and partition travel.
    kept = polls.withColumn("_rank", F.dense_rank().over(newest)).where(F.col("_rank") <= max_polls)
    counts = polls.groupBy("system").agg(
        F.greatest(F.count("*") - F.lit(max_polls), F.lit(0)).cast("int").alias("dropped_polls")
    )
    return (
        snapshots.join(kept.select("system", "datetime"), ["system", "datetime"], "left_semi")
        .join(counts, "system", "inner")
    )


def cap_size(update_minutes: float, poll_seconds: float) -> int:
    """Raw buffer cap: twice the polls in one aggregation interval."""
    import math

    return 2 * math.ceil(update_minutes * 60 / poll_seconds)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Every row of each system's last poll (its largest datetime)."""
    last = snapshots.groupBy("system").agg(F.max("datetime").alias("datetime"))
    return snapshots.join(last, ["system", "datetime"], "left_semi")
