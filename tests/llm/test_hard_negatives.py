"""Hard negatives against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import blocks, hard_negatives


def by_hand(rows, every):
    """Plain loops over all pairs, in Python's integers."""
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
             if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for anchor in (i for i in whole if i % every == 0):
        label, vector = whole[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), i) for i, (_, other) in whole.items() if i != anchor)
        for high, positive in [x for x in scores if whole[x[1]][0] == label][:5]:
            near = [(s, i) for s, i in scores if whole[i][0] != label and 80 * -high <= 100 * -s <= 100 * -high][:5]
            found += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1, 1e6])
@pytest.mark.parametrize("block", [65_536, 100])
def test_negatives_equal_all_pairs(spark, monkeypatch, scale, block):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block)
    draw = np.random.default_rng(2)
    rows = [(i, (scale * (draw.normal(size=20) * 0.3 + 0.5 * (i % 3 == np.arange(20) % 3))).tolist(), i % 3) for i in range(300)]
    rows[50:60] = [(i, rows[0][1], i % 3) for i in range(50, 60)]  # ties
    rows += [(300, None, 1), (301, [None] * 20, 1), (302, [float("nan")] * 20, 0), (303, [1.0] * 20, None), (None, [1.0] * 20, 1),
             (304, [1.0] * 3, 1), (320, [], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("own"))
    found = hard_negatives.hard_negatives(docs.union(docs.where("vec_id in (0, 5, 7)")), every=20).collect()
    expected = by_hand(rows, 20)
    assert expected and sorted(tuple(row) for row in found) == expected


def test_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
