"""Removal of repeated passages against a plain search through all windows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pedalytics.llm import repeated_passages


def made_up():
    """Invented texts that share passages, loops, copies and odd rows."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 9))) for _ in range(300)]
    passages = [draw.choices(vocabulary, k=n) for n in (19, 20, 21, 40, 90, 200)]
    texts = []
    for _ in range(60):
        words = draw.choices(vocabulary, k=draw.randint(0, 90))
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            start = draw.choice([0, 0, draw.randrange(len(passage))])
            at = draw.randint(0, len(words))
            words[at:at] = passage[start:start + draw.choice([25, 500])]
        texts.append(draw.choice(["", " "]) + "".join(word + draw.choice([" ", " ", "\n", "\t  "]) for word in words))
    texts += [None, "", " \n ", "la " * 70, "one two three " * 30, texts[3], texts[4].upper(), " ".join(vocabulary[:19]), " ".join(vocabulary[:20])]
    return list(enumerate(texts))


def by_hand(rows):
    """(n_words, n_removed, text) of each row, with a dictionary of all windows."""
    split = {row: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in sorted(set(rows), key=lambda x: (x[0] is not None, x[0] or 0))}
    seen, found = set(), {}
    for row, words in split.items():
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        found[row] = len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)
    return sorted(((row[0], *found[row]) for row in rows), key=str)


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_removed_words_equal_a_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_passages, "BROADCAST_ANCHORS", limit)
    monkeypatch.setattr(repeated_passages, "BROADCAST_BYTES", limit)
    rows = made_up()
    rows += [rows[7], (None, rows[9][1]), (8, " ".join(f"only{i}" for i in range(40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("own"))
    found = repeated_passages.without_repeated_passages(docs.repartition(5)).collect()
    expected = by_hand(rows)
    assert sum(row[2] for row in expected) > 500
    assert sorted((tuple(row) for row in found), key=str) == expected


def test_no_documents(spark):
    assert repeated_passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_that_swap_two_words_differ(spark):
    """Passages made up of the same words with two neighbours swapped are no repeats."""
    words = [f"word{i}" for i in range(20)]
    texts = [words] + [[*words[:i], words[i + 1], words[i], *words[i + 2:]] for i in range(19)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert [row["doc_id"] for row in repeated_passages.without_repeated_passages(docs).where("n_removed > 0").collect()] == []
