"""Every stage of the corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _text string, own_id string"
WORDS = ["".join(random.Random(i).choices("aeinorst", k=5)) for i in range(400)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows(*texts, source="s"):
    return [(i, text, "en", source, len(text or ""), "a", "b", "c") for i, text in texts]


def applied(spark, folder, stage, docs, tmp_path):
    spark.createDataFrame(docs, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/docs")
    left = dict(corpus_pipeline.STAGES)[stage](spark, spark.read.parquet(f"{tmp_path}/docs"), folder)
    assert left.columns == spark.createDataFrame([], SCHEMA).columns
    return sorted((tuple(row) for row in left.collect()), key=str)


def test_the_classifier_drops_text_unlike_trusted_text(spark, folder, tmp_path):
    good = rows(*[(i, prose(i)) for i in range(80)], (80, None), (None, prose(81)))
    bad = rows((90, "#$%&*|<>XYZ" * 30))
    assert applied(spark, folder, "quality classifier", good + bad, tmp_path) == sorted(good, key=str)


def test_documents_that_fail_a_rule_go(spark, folder, tmp_path):
    good = rows(*[(i, prose(i)) for i in range(30)], (None, prose(40)), (3, prose(3)))
    bad = rows((50, "too short"), (51, None), (52, "la la la la " * 20))
    assert applied(spark, folder, "quality rules", good + bad, tmp_path) == sorted(good, key=str)


def test_repeated_lines_go_whatever_the_ids(spark, folder, tmp_path):
    first, second, third = prose(1, 12), prose(2, 12), prose(3, 12)
    docs = rows((1, first), (1, f"{first}\n{second}"), (None, f"{third}\n{second}"), (2, first), (3, None), (3, ""))
    expected = rows((1, first), (1, second), (None, third), (3, None), (3, ""))
    expected[3] = (3, None, "en", "s", None, "a", "b", "c")
    assert applied(spark, folder, "line dedup", docs, tmp_path) == sorted(expected, key=str)


def test_one_of_each_group_stays_whatever_the_ids(spark, folder, tmp_path):
    near = prose(5, 400)
    docs = rows((1, near), (1, near), (2, near + " end"), (7, "start " + near), (7, prose(6)), (None, prose(7)), (None, near), (8, None), (8, ""))
    found = applied(spark, folder, "near-duplicate removal", docs, tmp_path)
    assert [row[1] for row in found if row[1] in (near, near + " end", "start " + near)] == [near]
    assert sorted(((row[0], row[1]) for row in found if row[1] != near), key=str) == sorted([(7, prose(6)), (None, prose(7)), (8, None), (8, "")], key=str)


def test_the_whole_pipeline_packs_what_is_left(spark, folder, tmp_path):
    docs = rows(*[(i, prose(i)) for i in range(80)], (100, prose(1)), (101, "too short"), (102, "#$%&*|<>XYZ" * 30))
    spark.createDataFrame(docs, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"]) == list(range(80)) and packed.groupby("sequence_id")["length"].sum().max() <= 4096
