"""Continuous attribution of API requests to active keys."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators.usage import attribute_requests
from pedalytics.plans.inputs import table
from pedalytics.streaming.common import locations, run_available, table_stream

USAGE_COLUMNS = ["id", "ts", "key_id", "endpoint", "query_str", "status_code", "response_ms"]


def stream_request_attribution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, checkpoint: str | None = None,
    once: bool = True,
) -> DataFrame:
    """Attribute arriving requests (stream) to active keys (static table)
    and append them to the usage log, partitioned by date.  The file sink
    and the checkpoint make each request appear exactly once."""
    out, ck = locations(spark, data_dir, "usage_log", warehouse, checkpoint)
    keys = table(spark, data_dir, "api_keys")
    usage = attribute_requests(table_stream(spark, data_dir, "api_requests"), keys)
    writer = usage.withColumn("date", F.to_date("ts")).writeStream.format("parquet").partitionBy("date").option(
        "path", out
    ).outputMode("append")
    run_available(writer, os.path.join(ck), once)
    return spark.read.schema(usage.schema).parquet(out).select(*USAGE_COLUMNS)
