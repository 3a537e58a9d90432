"""Blocks of rows that many queries visit: each block is prepared once, its queries stream past it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task holds at once.
BLOCK_ROWS = 65_536


def every_block(rows: DataFrame, queries: DataFrame, count: int, schema: str,
                prepare: Callable[[pa.Table], object], answer: Callable[[object, pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """answer(prepare(block), batch of queries) for every block of rows and every query.

    `rows` (with a vec_id) are dealt to blocks of about BLOCK_ROWS of the `count` rows, those of one
    vec_id to the same block. A block's rows come first in its partition, so only they are held in
    memory, however many queries follow.
    """
    blocks = max(1, -(-count // BLOCK_ROWS))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    visits = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = (rows.select(own.alias("_block"), F.struct(*rows.columns).alias("_row"))
              .unionByName(queries.select(visits.alias("_block"), F.struct(*queries.columns).alias("_query")), allowMissingColumns=True)
              .repartition(blocks, "_block").sortWithinPartitions("_block", F.col("_row").isNull()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ready = None, [], None
        for batch in batches:
            numbers = batch.column("_block").to_numpy()
            for number in sorted(set(numbers.tolist())):
                part = batch.filter(pa.array(numbers == number))
                if number != block:
                    block, held, ready = number, [], None
                row, query = part.column("_row"), part.column("_query")
                if row.null_count < len(row):
                    held.append(pa.Table.from_batches([pa.RecordBatch.from_struct_array(row.drop_null())]))
                if query.null_count < len(query) and held:
                    if ready is None:
                        ready = prepare(pa.concat_tables(held))
                    yield answer(ready, pa.RecordBatch.from_struct_array(query.drop_null()))

    return placed.mapInArrow(search, schema)
