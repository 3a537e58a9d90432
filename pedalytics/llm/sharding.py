"""Shards of near-equal bytes from a k-d tree over the documents' metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed, running_total, small


def text_place(column: str) -> Column:
    """A number that orders texts by their first six bytes; null comes first."""
    digits = F.rpad(F.substring(F.hex(F.encode(F.col(column), "UTF-8")), 1, 12), 12, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("double"), F.lit(0.0))


def number_place(column: str) -> Column:
    """The number itself; null comes first."""
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def kd_shards(items: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None,
              shards: int | None = None) -> DataFrame:
    """Adds `shard` (from 0) and `slot` (gapless from 0 within the shard) to rows with a `size`.

    The tree is split level by level. Each node is cut at the weighted median of the dimension
    along which it is widest, relative to the whole table, until its parts have `target_bytes`
    (or until there are `shards` of them). A node that ends as an odd number of shards is cut at
    the matching weighted quantile instead. Equal positions are split too, in the order of an
    arbitrary row number, so a hot value never makes a large shard; a shard differs from the mean
    by no more than a few rows' sizes. Repeated rows are rows of their own. An empty table gives an
    empty result. Columns other than `size` and those named by `dimensions` are carried along.
    """
    places = checkpointed(items.withColumns({
        "_row": F.monotonically_increasing_id(), "_at": F.array(*dimensions.values())}))
    spans = [F.max(F.col("_at")[i]) - F.min(F.col("_at")[i]) for i in range(len(dimensions))]
    total, *whole = places.agg(F.sum("size"), *spans).first()
    if total is None:
        return places.select(*items.columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shards = shards or math.ceil(total / target_bytes)
    nodes = places.withColumns({"_first": F.lit(0), "_shares": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards))):
        widths = F.array(*[span / F.lit(extent or 1.0) for span, extent in zip(spans, whole, strict=True)])
        widest = (nodes.groupBy("_first").agg(F.sum("size").alias("_bytes"), widths.alias("_widths"))
                  .select("_first", "_bytes", F.array_position("_widths", F.array_max("_widths")).cast("int").alias("_axis")))
        keyed = (nodes.join(small(widest), "_first")
                 .withColumn("_key", F.element_at("_at", F.col("_axis"))))
        left = F.floor(F.col("_shares") / 2).cast("int")
        goes_left = (F.col("_before") + F.col("size") / 2) * F.col("_shares") < F.col("_bytes") * left
        nodes = (running_total(keyed, "_first", ["_key", "_row"], F.col("size"), "_before")
                 .withColumn("_left", (F.col("_shares") == 1) | goes_left)
                 .withColumns({
                     "_first": F.when(F.col("_left"), F.col("_first")).otherwise(F.col("_first") + left),
                     "_shares": F.when(F.col("_shares") == 1, 1).when(F.col("_left"), left)
                     .otherwise(F.col("_shares") - left)})
                 .drop("_bytes", "_axis", "_key", "_before", "_left"))
    return (running_total(nodes.withColumnRenamed("_first", "shard"), "shard", ["_row"], F.lit(1).cast("long"), "slot")
            .select(*items.columns, "shard", "slot"))


def document_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard of near-equal bytes, with its size and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    items = documents.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"))
    placed = kd_shards(items, {"n_chars": number_place("n_chars"), "source": text_place("source"),
                               "lang": text_place("lang")}, shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
