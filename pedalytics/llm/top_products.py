"""Exact top-k inner products from a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.blocks import every_block
from pedalytics.llm.common import checkpointed

#: Quantised components are held within this distance of zero; larger ones give scores beyond a long.
LIMIT = 2**61
LONGEST = 2**63 - 1


class BitSlicedIndex:
    """Integer vectors as bitmaps: for each component and each bit of it, the rows where it is set.

    Rows are kept in order of their ids, so the first set bits are those of the smallest ids.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.bytes = -(-len(ids) // 64) * 8
        self.present = self.packed(np.ones(len(ids), bool))
        raised = self.vectors - self.vectors.min(0)
        self.slices = [[self.packed(column >> bit & 1) for bit in range(int(column.max()).bit_length())]
                       for column in np.ascontiguousarray(raised.T)]
        self.inverted = [[~one for one in column] for column in self.slices]

    def packed(self, bits: np.ndarray) -> np.ndarray:
        found = np.packbits(bits.astype(bool), bitorder="little")
        return np.pad(found, (0, self.bytes - len(found))).view(np.uint64)

    def total(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the inner product plus a constant, lowest first.

        A component's multiple is a few shifted copies of its slices; a negative copy is the
        inverted one, less a constant. Three slices of one weight become one of it and one of the
        next, until one slice of each weight is left.
        """
        weights: dict[int, list[np.ndarray]] = {}
        for factor, plain, inverted in zip(query.tolist(), self.slices, self.inverted, strict=True):
            shift = 0
            while factor:
                if factor & 1:
                    digit = 2 - (factor & 3)
                    factor -= digit
                    for bit, one in enumerate(plain if digit > 0 else inverted):
                        weights.setdefault(shift + bit, []).append(one)
                factor >>= 1
                shift += 1
        result, weight = [], 0
        while weight <= max(weights, default=-1):
            held = weights.get(weight, [])
            carried = weights.setdefault(weight + 1, []) if len(held) > 1 else []
            while len(held) > 2:
                a, b, c = held.pop(), held.pop(), held.pop()
                either = a ^ b
                held.insert(0, either ^ c)
                carried.append(a & b | either & c)
            if len(held) == 2:
                a, b = held
                held = [a ^ b]
                carried.append(a & b)
            result.append(held[0] if held else np.zeros_like(self.present))
            weight += 1
        return result

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows whose id is not `own`; smaller ids win ties."""
        open_rows = self.present
        low, high = np.searchsorted(self.ids, [own, own + 1])
        if high > low:
            mask = np.ones(len(self.ids), bool)
            mask[low:high] = False
            open_rows = self.packed(mask)
        chosen, count = np.zeros_like(open_rows), 0
        for one in reversed(self.total(query)):
            ahead = open_rows & one
            n = int(np.bitwise_count(ahead).sum())
            if count + n > k:
                open_rows = ahead
            else:
                chosen |= ahead
                count += n
                open_rows = open_rows & ~one
        rows = self.rows(chosen)
        rows = np.concatenate([rows, self.rows(open_rows)[:k - count]])
        scores = [sum(x * y for x, y in zip(row, query.tolist(), strict=True)) for row in self.vectors[rows].tolist()]
        return self.ids[rows], np.array([max(-LONGEST, min(LONGEST, x)) for x in scores], np.int64)

    @staticmethod
    def rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and `vector`, the floor of `scale` times each component.

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("vector"))


def top_products(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Both frames have vec_id and an integer `vector`; shorter vectors count as padded with zeros. A
    query is not compared with rows of its own id, and a repeated query id counts once. Every block of
    rows is indexed once and answers all queries; only its k best rows per query go on.
    """
    rows = checkpointed(rows)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def index(block: pa.Table) -> BitSlicedIndex:
        vectors = block["vector"].to_pylist()
        width = max(map(len, vectors))
        return BitSlicedIndex(block["vec_id"].to_numpy(), np.array([v + [0] * (width - len(v)) for v in vectors], np.int64).reshape(len(vectors), width))

    def search(block: BitSlicedIndex, asked: pa.RecordBatch) -> pa.RecordBatch:
        width, own, found = block.vectors.shape[1], asked.column("vec_id").to_pylist(), []
        for one, query in zip(own, asked.column("vector").to_pylist(), strict=True):
            found.append(block.top(one, np.array((query + [0] * width)[:width], np.int64), k))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(own, [len(ids) for ids, _ in found])), *[pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]],
                                          ["query_id", "vec_id", "score"])

    best = every_block(rows, queries, rows.count(), "query_id long, vec_id long, score long", index, search)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Top products of the rows whose id is divisible by `every`, against all rows."""
    rows = quantised(embeddings)
    return top_products(rows, rows.where(F.col("vec_id") % every == 0), k)
