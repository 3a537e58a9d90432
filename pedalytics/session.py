"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Every timestamp is an instant; local wall times are derived per row from the
# system's zone, never from the session, so the session is pinned to UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "pedalytics", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings that results depend on (UTC session zone,
    micro-second Parquet timestamps, dynamic partition overwrite)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.parquet.outputTimestampType",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_DEFAULTS[key])
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
