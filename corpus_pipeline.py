"""From raw documents to training sequences: filter, clean, deduplicate and pack.

Each stage takes (spark, docs, folder), where docs are the documents that the stage before kept and
folder holds the other tables. All but the last return documents with their own columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import line_duplicates, near_duplicates, packing, quality_rules, trusted_text
from pedalytics.llm.common import checkpointed, small, stored
from pedalytics.llm.queries import table, tokenizer


#: What the operators read. Other columns are carried along in one, so that no name clashes with theirs.
READ = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """The stage, returning documents with the columns that they came with."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        rest = [f"`{c}`" for c in docs.columns if c not in READ]
        if not rest:
            return stage(spark, docs, folder).select(docs.columns)
        left = stage(spark, docs.select(*[c for c in READ if c in docs.columns], F.struct(*rest).alias("carried")), folder)
        return left.select(*[c if c in READ else f"carried.`{c}`" for c in docs.columns])

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with their place in the stored table as doc_id, so that rows with equal or no ids are told apart.

    The first id is kept in `own_id`.
    """
    return docs.withColumnRenamed("doc_id", "own_id").withColumn("doc_id", F.monotonically_increasing_id())


@keeping_columns
def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is as predictable as trusted text of their language."""
    trusted = trusted_text.trusted_ids(table(spark, folder, "labels"))
    return trusted_text.with_verdict(docs, trusted).where("_quality.kept")


@keeping_columns
def passing_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule and come from a source that is not rejected."""
    measured = stored(quality_rules.with_measures(docs))  # else each use of a measure computes it again
    return quality_rules.with_verdict(measured).where("_kept")


@keeping_columns
def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines seen before; those of which nothing else is left go."""
    cleaned = line_duplicates.without_repeated_lines(numbered(docs))
    blank = F.length(F.btrim("text", F.lit(" \t\n\x0b\f\r"))) == 0
    left = cleaned.where(~(F.coalesce(blank, F.lit(True)) & (F.col("_removed") > 0))).drop("doc_id").withColumnRenamed("own_id", "doc_id")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


@keeping_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = numbered(docs)
    dropped = checkpointed(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"))
    return docs.join(small(dropped), "doc_id", "left_anti").drop("doc_id").withColumnRenamed("own_id", "doc_id")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 4096 tokens."""
    return packing.packed_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", well_written),
    ("quality rules", passing_rules),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents; each stage's result is stored before the next reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
