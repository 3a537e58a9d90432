"""Rule-based document quality with a verdict on each host, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed, small

WINDOW = 8
#: A host whose shrunk failure rate is above this loses all its documents.
HOST_LIMIT = 0.5


def with_measures(documents: DataFrame) -> DataFrame:
    """Adds the struct `_rules` with what the rules look at; a null text has no words or lines."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)
    found = (documents.withColumn("_words", F.array_remove(F.split(text, "[ \t-\r]+"), ""))
             .withColumns({"_lines": lines, "_hashes": F.transform("_words", lambda word: F.xxhash64(word))}))
    for width in (1, 2, 4):  # runs of 2, 4 and 8 words from pairs of half their length
        found = found.withColumn("_hashes", F.zip_with(
            "_hashes", F.slice("_hashes", width + 1, F.size("_words")), lambda left, right: F.xxhash64(left, right)))
    windows = F.slice("_hashes", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))
    found = found.withColumn("_hashes", windows)
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    found = found.withColumn("_hashes", F.when(repeats, ordered))
    return found.withColumn("_rules", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered("_hashes"), F.lit(0)).cast("long").alias("n_repeat_words"),
    )).drop("_words", "_lines", "_hashes")


def _covered(windows: str) -> Column:
    """Words in windows whose hash occurs twice or more, given the windows in order of their hashes.

    Equal windows are neighbours. The starts of those, sorted, cover WINDOW words each, less where
    the one before reaches over them.
    """
    none = F.array().cast("array<int>")
    equal = F.zip_with(windows, F.slice(windows, 2, F.size(windows)), lambda a, b: F.when(
        a.hash == b.hash, F.array(a.start, b.start)).otherwise(none))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(F.array_distinct(F.flatten(equal))), start, lambda seen, at: F.struct(
        (at + WINDOW).alias("end"), (seen.n + WINDOW - F.greatest(seen.end - at, F.lit(0))).alias("n"))).n


def base_failed(rules: str = "_rules") -> Column:
    """Too few words, or too many of them in repeated windows."""
    rule = F.col(rules)
    return (rule.n_words < 20) | (100 * rule.n_repeat_words > 30 * rule.n_words)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per `source` with its failures, its shrunk failure rate and whether it is rejected.

    The failures of all hosts give a beta prior by its moments; a host's rate is the mean of its
    posterior, so a host with few documents stays near the mean of all documents. What rates differ by
    chance is taken off their spread first, with two standard deviations of it: hosts that do not
    differ by more all get the same rate.
    """
    hosts = checkpointed(measured.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum(base_failed().cast("long")).alias("failures")))
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("bad"), F.count("*").alias("hosts"), F.sum(F.col("documents") ** 2).alias("squares"),
                      F.sum(F.col("failures") ** 2 / F.col("documents")).alias("of_rates"))
    mean, free = F.col("bad") / F.col("n"), F.col("hosts") - 1
    spread = (F.col("of_rates") - F.col("n") * mean**2) / (mean * (1 - mean))  # `free` if hosts differ by chance alone
    most = F.col("n") - F.col("squares") / F.col("n") - free
    alike = F.when((mean > 0) & (mean < 1) & (most > 0), F.greatest(F.least((spread - free - 2 * F.sqrt(2 * free)) / most, F.lit(1.0)), F.lit(0.0)))
    prior = total.select(mean.alias("mean"), F.coalesce(alike, F.lit(0.0)).alias("alike"))  # how much documents of one host are alike
    shrunk = (F.col("failures") * F.col("alike") + F.col("mean") * (1 - F.col("alike"))) / (F.col("documents") * F.col("alike") + 1 - F.col("alike"))
    return (hosts.join(F.broadcast(prior)).select("source", "documents", "failures", shrunk.alias("rate"), (shrunk > HOST_LIMIT).alias("rejected")))


def with_verdict(measured: DataFrame) -> DataFrame:
    """Adds `_kept`: false if the document fails a rule itself or comes from a rejected host.

    Rows without a source form a host of their own. Needs `_rules`.
    """
    rejected = host_verdicts(measured).where("rejected").select(F.col("source").alias("_source"), F.lit(True).alias("_rejected"))
    joined = measured.join(small(rejected), F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("_kept", ~base_failed() & F.col("_rejected").isNull()).drop("_source", "_rejected")


def document_quality(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    measured = checkpointed(with_measures(documents.select("doc_id", "source", "text")).drop("text"))
    return with_verdict(measured).select("doc_id", "_rules.*", base_failed().alias("base_failed"), F.col("_kept").alias("kept"))
