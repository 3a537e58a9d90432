"""Read the stored tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pedalytics.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table.  Column selection and filters applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
