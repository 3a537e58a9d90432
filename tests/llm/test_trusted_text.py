"""The model of trusted text against a plain one that keeps all counts in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest

from pedalytics.llm import trusted_text


def plain_model(texts):
    """A function that gives the probability of a run's last byte: interpolated modified Kneser-Ney."""
    order = trusted_text.ORDER
    counts = {order: Counter(text[i:i + order] for text in texts for i in range(len(text) - order + 1))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(run[1:] for run in counts[length + 1])
    followers, discounts = defaultdict(list), {}
    for length, found in counts.items():
        n1, n2, n3, n4 = (max(sum(n == i for n in found.values()), 1) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        discounts[length] = [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]
        for run, n in found.items():
            followers[run[:-1]].append(n)

    def probability(run):
        if not run:
            return 1 / 256
        lower, after = probability(run[1:]), followers.get(run[:-1])
        if not after:
            return lower
        less = discounts[len(run)]
        taken = sum(less[min(n, 3) - 1] for n in after)
        n = counts[len(run)][run]
        return ((n - less[min(n, 3) - 1] if n else 0) + taken * lower) / sum(after)

    return probability


@pytest.mark.parametrize("chunk", [1 << 20, 700])
def test_information_equals_a_plain_model(spark, monkeypatch, chunk):
    monkeypatch.setattr(trusted_text, "CHUNK_BYTES", chunk)
    draw = random.Random(8)
    # made-up texts, some of them with bytes or runs that the model never saw
    texts = ["".join(draw.choices("aabbcdé \n", k=draw.randint(1, 200))) for _ in range(60)]
    odd = [None, "", "ab", "ж" * 20, "xyz\0" * 9, texts[3], texts[3], "a" * 5000]
    model = trusted_text.learned(spark.createDataFrame([(text,) for text in texts], "text string"))
    docs = spark.createDataFrame(list(enumerate([*texts[::3], *odd])), "doc_id long, text string")
    found = {row["doc_id"]: row["_text"] for row in trusted_text.with_information(docs, model, ["doc_id"]).collect()}
    probability, order = plain_model([text.encode() for text in texts]), trusted_text.ORDER
    for doc_id, text in docs.collect():
        data = (text or "").encode()
        runs = [data[i:i + order] for i in range(len(data) - order + 1)]
        assert found[doc_id]["bytes"] == len(runs)
        assert found[doc_id]["bits"] == pytest.approx(-sum(math.log2(probability(run)) for run in runs), rel=1e-5)


def test_half_of_all_trusted_documents_give_the_counts(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'fr', 'en') as lang")
    counted = trusted_text.counted_ids(docs, docs.select("doc_id")).join(docs, "doc_id").groupBy("lang").count().collect()
    assert dict(map(tuple, counted)) == {"en": 40_000, "fr": 20_000}
