"""Helpers shared by the corpus operators: lineage, sizes and exact running totals."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A side with at most this many narrow rows may be broadcast.
BROADCAST_ROWS = 1_000_000


def checkpoint_folder(session: SparkSession) -> str:
    """The folder for intermediate tables, set first if the session has none.

    A cluster names a shared folder in ``spark.checkpoint.dir``. Only a local session without that
    setting gets a temporary folder of its own.
    """
    context = session.sparkContext
    if context.getCheckpointDir() is None:
        folder = session.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the checkpoint folder, without its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint if it has at most `rows` rows, else as it is.

    Give it stored or cheap frames: their rows are counted.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def running_total(df: DataFrame, group: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Adds `name`: the sum of `amount` over the rows of the same group that come earlier in `order`.

    Rows are dealt to partitions by ranges of (group, order), so a group of any size is spread
    over many tasks; only one sum per partition and group travels between them. `order` must tell
    all rows of a group apart.
    """
    session = df.sparkSession
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(df.repartitionByRange(parts, group, *order)
                          .withColumns({"_part": F.spark_partition_id(), "_amount": amount}))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part", group).agg(F.sum("_amount").alias("_sum"))
              .select("_part", group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("_part", group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.join(small(starts), ["_part", group])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop("_part", "_amount", "_start"))


def stored(df: DataFrame) -> DataFrame:
    """`df`, written as Parquet in a new folder of the session's checkpoint folder and read again."""
    session = df.sparkSession
    folder = f"{checkpoint_folder(session)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return session.read.parquet(folder)
