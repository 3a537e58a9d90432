"""The partitioned activity store and the versioned dimension tables.

Hourly and daily facts live under one root per grain, partitioned by
``system, feed, year, month`` where year and month are *local* to the
system.  Writes replace only the partitions present in the written frame
(dynamic partition overwrite), so re-running a job for the same input is
idempotent and untouched months survive.

Dimensions (stations, vehicle types) are written as a new ``version=N``
folder each time; readers take the latest version and earlier ones stay
readable.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pedalytics.functions import timeutil
from pedalytics.operators.common import bounded_broadcast, sum_long, with_zone
from pedalytics.schemas import ACTIVITY_STORE

PARTITIONS = ["system", "feed", "year", "month"]
#: Logs that only sums are made of hold all systems of a month together: few files, however many systems there are.
LOG_PARTITIONS = ["year", "month"]
FACT_COLUMNS = ["datetime", "station_id", "vehicle_type_id", "trips", "returns"]


def default_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Where jobs keep their tables unless told otherwise: a folder of the
    session's SQL warehouse named after the source data folder, so that
    deployments reading different sources never share tables."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    source = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(source.rstrip("/")) or "data"
    return f"{base}/pedalytics/{name}-{tag}"


def with_local_partitions(df: DataFrame, registry: DataFrame, feed: str | None = None) -> DataFrame:
    """Add the local ``year`` and ``month`` of ``datetime`` (and ``feed``)."""
    if feed is not None:
        df = df.withColumn("feed", F.lit(feed))
    zoned = with_zone(df, registry)
    return zoned.select(
        "system", "feed",
        timeutil.local_year("datetime", "tz").alias("year"),
        timeutil.local_month("datetime", "tz").alias("month"),
        *FACT_COLUMNS,
    )


def write_activity(df: DataFrame, registry: DataFrame, root: str, feed: str | None = None) -> None:
    """Replace the (system, feed, local year, month) partitions present in
    ``df`` under ``root``; every other partition is left as it is."""
    replace_partitions(with_local_partitions(df, registry, feed), root, PARTITIONS)


def replace_partitions(df: DataFrame, root: str, partition_by: list[str], together: bool = False) -> None:
    """Write ``df``, replacing the partitions present in it.  Rows of a
    partition come together first, unless they are ``together`` already, else
    every task would write a file to each."""
    (
        (df if together else df.hint("rebalance", *partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored table, or no rows if its folder does not exist yet; any other error propagates."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_activity(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Scan a stored grain.  A root that does not exist yet gives a typed
    empty frame; any other read error propagates (never treated as empty)."""
    df = read_or_empty(spark, root, ACTIVITY_STORE)
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df


def touched_partitions(df: DataFrame, registry: DataFrame, feed: str | None = None) -> DataFrame:
    """Distinct (system, feed, year, month) partitions a frame writes to.
    Months are told from the different hours, not from every row."""
    if feed is not None:
        df = df.withColumn("feed", F.lit(feed))
    hours = with_zone(df.select("system", "feed", "datetime").distinct(), registry)
    year, month = timeutil.local_year("datetime", "tz"), timeutil.local_month("datetime", "tz")
    return hours.select("system", "feed", year.alias("year"), month.alias("month")).distinct()


def rebuild_daily(
    spark: SparkSession, registry: DataFrame, hourly_root: str, daily_root: str, touched: DataFrame
) -> None:
    """Recompute the daily partitions of the touched local months from the
    stored hourly rows.  A local day lies in one local month, so a month's
    days depend only on that month's hours.  ``touched`` may name whole feeds
    of systems (system, feed) instead of months.

    A month's hours come together once, to be summed and written there."""
    hours = read_activity(spark, hourly_root).join(bounded_broadcast(touched), touched.columns, "left_semi")
    days = (
        with_zone(hours, registry)
        .withColumn("datetime", timeutil.day_start("datetime", "tz"))
        .repartition(*PARTITIONS)
        .groupBy("system", "feed", "year", "month", "datetime", "station_id", "vehicle_type_id")
        .agg(sum_long("trips"), sum_long("returns"))
    )
    replace_partitions(days.select(*PARTITIONS, *FACT_COLUMNS), daily_root, PARTITIONS, together=True)


def start_changes(spark: SparkSession, registry: DataFrame, root: str, history: DataFrame) -> None:
    """Store the hourly ``history`` (with its ``feed``) as what :func:`add_changes` adds to, unless that was done.

    ``base`` is written last, so a run that stopped before is repeated.
    """
    if not read_activity(spark, os.path.join(root, "base")).isEmpty():
        return
    rows = history.groupBy("system", "feed", *FACT_COLUMNS[:3]).agg(sum_long("trips"), sum_long("returns"))
    hourly_root = os.path.join(root, "hourly")
    write_activity(rows, registry, hourly_root)
    stored = read_activity(spark, hourly_root)
    rebuild_daily(spark, registry, hourly_root, os.path.join(root, "daily"), stored.select("system", "feed").distinct())
    replace_partitions(stored, os.path.join(root, "base"), LOG_PARTITIONS)


def add_changes(
    spark: SparkSession, registry: DataFrame, root: str, changes: DataFrame, batch: int,
    counted: DataFrame | None = None, again: DataFrame | None = None,
) -> None:
    """Add signed hourly ``changes`` (with their ``feed``) to the tables under ``root``.

    ``base`` holds what was stored first, ``changes`` every batch in its own
    partition, ``hourly`` and ``daily`` their sums.  Repeating a batch replaces
    its changes, so nothing counts twice.  Only the (system, feed, local year,
    month) partitions with changes are summed anew, and those of ``again``
    (system, feed).  ``counted`` (system, stored_feed, feed) says which kinds of
    changes make up a feed; by default each makes up its own.
    """
    log = os.path.join(root, "changes")
    append_rows(with_local_partitions(changes, registry), log, LOG_PARTITIONS, batch, PARTITIONS)
    every = read_or_empty(spark, log, StructType([*ACTIVITY_STORE, StructField("batch", IntegerType())])).where(F.col("batch") <= batch)
    if counted is not None:
        every = every.withColumnRenamed("feed", "stored_feed").join(counted, ["system", "stored_feed"])
    touched = every.where(F.col("batch") == batch).select(*PARTITIONS)
    if again is not None:
        touched = touched.unionByName(every.join(again, ["system", "feed"], "left_semi").select(*PARTITIONS))
    touched = touched.distinct().persist()
    base = read_activity(spark, os.path.join(root, "base"))
    rows = base.unionByName(every.select(*base.columns)).join(touched, PARTITIONS, "left_semi")
    hourly_root = os.path.join(root, "hourly")
    write_activity(rows.groupBy("system", "feed", *FACT_COLUMNS[:3]).agg(sum_long("trips"), sum_long("returns")), registry, hourly_root)
    rebuild_daily(spark, registry, hourly_root, os.path.join(root, "daily"), touched)
    touched.unpersist()


def _latest_version(spark: SparkSession, path: str) -> int:
    row = read_or_empty(spark, path, "version int").agg(F.max("version")).first()
    return int(row[0] or 0)


def write_dimension(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as the next version of dimension ``name``; return it."""
    spark = df.sparkSession
    path = os.path.join(root, name)
    version = _latest_version(spark, path) + 1
    df.write.mode("overwrite").parquet(os.path.join(path, f"version={version}"))
    return version


def read_dimension(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The latest (or a given) version of a dimension table."""
    path = os.path.join(root, name)
    version = version or _latest_version(spark, path)
    return spark.read.parquet(os.path.join(path, f"version={version}"))


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a small table whole, with no backup (the system table)."""
    df.write.mode("overwrite").parquet(os.path.join(root, name))


def append_rows(
    df: DataFrame, root: str, partition_by: list[str], batch_id: int | None = None, together: list[str] | None = None
) -> None:
    """Append to a log table partitioned by ``partition_by``.

    With a ``batch_id`` the rows go to that batch's own partition, replacing
    it, so a replayed micro-batch writes nothing twice.  Rows of a partition
    come together first, else every task would write a file to each.  If most
    rows go to one partition, finer columns ``together`` give several tasks work.
    """
    if partition_by:
        df = df.hint("rebalance", *(together or partition_by))
    if batch_id is None:
        df.write.mode("append").partitionBy(*partition_by).parquet(root)
        return
    (
        df.withColumn("batch", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .parquet(root)
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write records as JSON lines, keeping NULL fields as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
