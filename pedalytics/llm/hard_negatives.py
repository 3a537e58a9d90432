"""Hard negatives by a vertical scan: dimension after dimension, while bounds shrink the candidates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.blocks import every_block
from pedalytics.llm.common import checkpointed

#: Dimensions read between two looks at the bounds.
STEP = 8
#: The largest whole number up to which all are exact as floating-point numbers.
EXACT = 2**53
LONGEST = 2**63 - 1


def quantised(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and `vector`, the floor of `scale` times each component.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))


@dataclass
class Columns:
    """Rows by dimension, in order of their ids, with each dimension's smallest and largest value.

    Values are floating-point numbers while all products are exact in them, else Python's integers.
    """

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Columns:
        ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        vectors = rows["vector"].take(pa.array(first)).combine_chunks()
        size = np.diff(vectors.offsets.to_numpy())
        values = np.zeros((max(int(size.max()), 1), len(ids)), np.int64)
        row = np.repeat(np.arange(len(ids)), size)
        values[np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size), row] = vectors.flatten().to_numpy()
        return cls(ids, rows["label"].to_numpy()[first], values, values.min(1), values.max(1))

    def best(self, own: int, anchor: np.ndarray, of_label: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score) the ids and scores of its k best rows with `of_label`, but not `own`.

        Dimensions are read in order of the anchor's falling magnitude. What the others can still add,
        at least and at most, bounds every score. A row stays while its bounds meet a window in which
        fewer than k rows are sure to score higher; what is left at the end has its exact score.
        """
        width = min(len(anchor), len(self.values))
        order = np.argsort(-np.abs(anchor[:width].astype(float)), kind="stable")
        largest = max(int(self.high.max()), -int(self.low.min())) * max(int(anchor.max(initial=0)), -int(anchor.min(initial=0)))
        kind = float if largest * max(width, 1) < EXACT else object
        factor = anchor[order].astype(kind)
        ends = factor * self.low[order].astype(kind), factor * self.high[order].astype(kind)
        left_low, left_high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (np.minimum(*ends), np.maximum(*ends)))
        rows = np.flatnonzero(of_label & (self.ids != own))
        score = np.zeros(len(rows), kind)
        for start in range(0, width, STEP):
            dimensions = order[start:start + STEP]
            for one, x in zip(dimensions.tolist(), factor[start:start + STEP], strict=True):
                score += self.values[one, rows].astype(kind) * x
            done = min(start + STEP, width)
            least, most = score + left_low[done], score + left_high[done]
            stay = np.zeros(len(rows), bool)
            for low, high in windows:
                sure = least[(least >= low) & (most <= high)]
                bound = max(low, np.sort(sure)[-k]) if len(sure) > k else low
                stay |= (most >= bound) & (least <= high)
            rows, score = rows[stay], score[stay]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((score >= low) & (score <= high))
            inside = inside[np.argsort(-score[inside], kind="stable")[:k]]
            found.append((self.ids[rows[inside]], score[inside]))
        return found


def _vectors(queries: pa.RecordBatch) -> list[np.ndarray]:
    return [np.array(x, np.int64) for x in queries.column("vector").to_pylist()]


def _longs(scores: list[np.ndarray]) -> pa.Array:
    return pa.array([max(-LONGEST, min(LONGEST, int(x))) for part in scores for x in part], pa.int64())


def _positives(block: Columns, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    anchors = queries.column("vec_id").to_pylist()
    found = [block.best(anchor, vector, block.labels == label, [(-np.inf, np.inf)], k)[0]
             for anchor, vector, label in zip(anchors, _vectors(queries), queries.column("label").to_pylist(), strict=True)]
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat(anchors, [len(ids) for ids, _ in found]), pa.int64()),
        pa.array(np.concatenate([ids for ids, _ in found]), pa.int64()), _longs([x for _, x in found])], ["anchor_id", "vec_id", "score"])


def _negatives(block: Columns, queries: pa.RecordBatch, k: int, percent: int) -> pa.RecordBatch:
    anchor_id, positive_id, positive_score, ids, scores = [], [], [], [], []
    for anchor, vector, label, positives in zip(queries.column("vec_id").to_pylist(), _vectors(queries), queries.column("label").to_pylist(),
                                                queries.column("positives").to_pylist(), strict=True):
        windows = [(-(-percent * x["score"] // 100), x["score"]) for x in positives]
        for positive, (found, found_scores) in zip(positives, block.best(anchor, vector, block.labels != label, windows, k), strict=True):
            anchor_id += [anchor] * len(found)
            positive_id += [positive["vec_id"]] * len(found)
            positive_score += [positive["score"]] * len(found)
            ids.append(found)
            scores.append(found_scores)
    return pa.RecordBatch.from_arrays([
        pa.array(anchor_id, pa.int64()), pa.array(positive_id, pa.int64()), pa.array(np.concatenate(ids) if ids else [], pa.int64()),
        pa.array(positive_score, pa.int64()), _longs(scores)], ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def ranked(rows: DataFrame, group: list[str], score: str, own: str, k: int) -> DataFrame:
    """The k rows of each group with the highest score, ties by the smaller id, with their rank."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), own))).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """The rows of other labels that score almost as high with an anchor as rows of its own label.

    Anchors are the rows whose vec_id is divisible by `every`. A row's score is the inner product of
    the components times `scale`, rounded down. An anchor's positives are its best other rows of the
    same label. For each, the negatives are the best rows of other labels that score at least
    `percent` hundredths of the positive and no more than it. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Rows with a null
    in id, label or vector, or with a non-finite component, take no part; of rows with the same vec_id
    one does. Shorter vectors count as padded with zeros. A score beyond a long is held at its end.
    """
    rows = checkpointed(quantised(embeddings, scale))
    count = rows.count()
    anchors = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    near = every_block(rows, anchors, count, "anchor_id long, vec_id long, score long", Columns.of, lambda block, x: _positives(block, x, positives))
    near = (ranked(near, ["anchor_id"], "score", "vec_id", positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    asked = checkpointed(anchors.join(near, anchors["vec_id"] == near["anchor_id"]).select("vec_id", "label", "vector", "positives"))
    found = every_block(rows, asked, count, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                        Columns.of, lambda block, x: _negatives(block, x, negatives, percent))
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
