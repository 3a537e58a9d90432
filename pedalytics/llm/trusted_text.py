"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pedalytics.llm.common import checkpointed, small, stored
from pedalytics.llm.words import slices, utf8

#: Bytes in a run: each byte is predicted from those before it in the run.
ORDER = 5
#: Up to so many ids of the documents that give the counts are sent to all workers; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000
#: The share of a language's trusted documents that its limit lets pass.
QUANTILE = 0.99
#: A text is judged as if this many more bytes of its language's typical text belonged to it.
PRIOR_BYTES = 100
#: Texts that ask for the counts of their runs together, in bytes.
CHUNK_BYTES = 32 << 20
#: The model lies in this many shards. Each answers for this many chunks of text in one task.
SHARDS, CHUNKS_PER_TASK = 64, 256


def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ORDER bytes within the texts, as numbers, and the bounds of the texts."""
    data, offsets = utf8(batch.column("text"))
    count = max(len(data) - ORDER + 1, 0)
    codes = np.zeros(count, np.int64)
    for i in range(ORDER):
        codes = codes << 8 | data[i:i + count]
    sizes = np.maximum(np.diff(offsets) - ORDER + 1, 0)
    whole = np.zeros(len(data) + 1, np.int64)
    filled = np.flatnonzero(sizes)
    np.add.at(whole, offsets[filled], 1)
    np.add.at(whole, offsets[filled] + sizes[filled], -1)
    return codes[np.cumsum(whole)[:count] > 0], np.concatenate([[0], np.cumsum(sizes)])


@dataclass
class Model:
    """Probabilities of a byte after one other, and a table of what longer runs add to them.

    The table has (shard, order, context, run, value). Without `context`, value is the run's own
    discounted share; with it, the weight that the next lower order has after that context. A run and
    its contexts of all orders are in one shard, which the two bytes before its last one choose.
    """

    pairs: np.ndarray
    longer: DataFrame


def learned(texts: DataFrame) -> Model:
    """The model of the texts: runs are counted in tasks and added up by a shuffle."""
    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, n = np.unique(runs(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["run", "n"])

    counts = checkpointed(texts.select("text").mapInArrow(count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")))
    orders = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):  # shorter runs count the different bytes before them
        orders[order] = orders[order + 1].groupBy((F.col("run") % 256**order).alias("run")).agg(F.count("*").alias("n"))
    table = checkpointed(reduce(DataFrame.union, [discounted(orders[order], order) for order in orders]))
    short = table.where("order < 3").toPandas()  # at most 256 * 256 runs
    probability = np.full(256, 1 / 256)
    for order in (1, 2):
        part = short[short["order"] == order]
        weight, own = np.ones(256 ** (order - 1)), np.zeros(256**order)
        weight[part["run"][part["context"]]] = part["value"][part["context"]]
        own[part["run"][~part["context"]]] = part["value"][~part["context"]]
        probability = (weight[:, None] * probability).ravel() + own
    return Model(probability, table.where("order >= 3"))


def shard_of(pair: Column | np.ndarray) -> Column | np.ndarray:
    """The shard of two bytes."""
    return pair * 40503 % 65536 % SHARDS


def discounted(counts: DataFrame, order: int) -> DataFrame:
    """Of each run its discounted share of its context, and of each context the weight of the lower order."""
    n1, n2, n3, n4 = (max(x or 0, 1) for x in counts.agg(*[F.sum((F.col("n") == i).cast("long")) for i in range(1, 5)]).first())
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(d, 0.1), top) for d, top in ((1 - 2 * y * n2 / n1, 0.9), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.9))]
    discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    placed = counts.withColumns({"before": F.shiftright("run", 8), "discount": discount})
    contexts = placed.groupBy("before").agg(F.sum("n").alias("total"), F.sum("discount").alias("taken"))
    own = placed.join(contexts, "before").select("before", F.lit(False).alias("context"), "run", ((F.col("n") - F.col("discount")) / F.col("total")).alias("value"))
    left = contexts.select("before", F.lit(True), "before", F.col("taken") / F.col("total"))
    return own.union(left).select(shard_of(F.col("before") % 65536).cast("int").alias("shard"), F.lit(order).alias("order"), "context", "run", "value")


def information(wanted: np.ndarray, pairs: np.ndarray, longer: pa.Table) -> np.ndarray:
    """The bits that the last byte of each run takes, given those before it; `longer` is the runs' shard."""
    order, context, run, value = (longer[name].to_numpy() for name in ("order", "context", "run", "value"))

    def read(part: np.ndarray, keys: np.ndarray, otherwise: float) -> np.ndarray:
        known, values = run[part], value[part]
        if not len(known):
            return np.full(len(keys), otherwise)
        by_run = np.argsort(known)
        at = by_run[np.minimum(np.searchsorted(known, keys, sorter=by_run), len(known) - 1)]
        return np.where(known[at] == keys, values[at], otherwise)

    probability = pairs[wanted & 0xFFFF]
    for length in range(3, ORDER + 1):
        ending = wanted & (256**length - 1)
        probability = (read((order == length) & context, ending >> 8, 1.0) * probability
                       + read((order == length) & ~context, ending, 0.0))
    return -np.log2(probability)


def with_information(documents: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """The columns, and the struct `_text`: the bits that the model needs for the text, and for how many bytes.

    Texts are dealt into chunks. Each chunk sends its different runs to the model's shards, where they
    are joined with the counts, and adds up what comes back for every text. Different runs grow far
    slower than text, so little is sent, and no task holds more than a chunk or a part of a shard.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    dealt = documents.select(*dict.fromkeys([*columns, "text"]), F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("_chunk"))
    pairs = documents.sparkSession.sparkContext.broadcast(model.pairs)
    answer_type = pa.schema([("chunk", pa.int64()), ("runs", pa.binary()), ("bits", pa.binary())])

    def ask(texts: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.unique(runs(batch)[0]) for batch in slices(texts.to_batches())]))
        shard = shard_of(found >> 8 & 0xFFFF)
        parts = [(i, found[shard == i].tobytes()) for i in np.unique(shard).tolist()]
        chunk = texts["_chunk"][0].as_py()
        return pa.table({"chunk": pa.array([chunk] * len(parts), pa.int64()), "task": pa.array([chunk // CHUNKS_PER_TASK] * len(parts), pa.int64()),
                         "shard": pa.array([i for i, _ in parts], pa.int32()), "runs": pa.array([part for _, part in parts], pa.binary())})

    def answer(asked: pa.Table, longer: pa.Table) -> pa.Table:
        if not len(asked):
            return answer_type.empty_table()
        parts = [np.frombuffer(part, np.int64) for part in asked["runs"].to_pylist()]
        wanted = np.unique(np.concatenate(parts))
        bits = information(wanted, pairs.value, longer).astype(np.float32)
        return pa.table([asked["chunk"], asked["runs"], pa.array([bits[np.searchsorted(wanted, part)].tobytes() for part in parts], pa.binary())], answer_type)

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(answers["runs"].to_pylist()), np.int64)
        by_run = np.argsort(known)
        known, bits = known[by_run], np.frombuffer(b"".join(answers["bits"].to_pylist()), np.float32)[by_run]
        found = []
        for batch in slices(texts.to_batches()):
            codes, bounds = runs(batch)
            length, total = np.diff(bounds), np.zeros(len(batch))
            if len(codes):  # each text is added up alone, so its bits do not depend on its neighbours
                total[length > 0] = np.add.reduceat(bits[np.searchsorted(known, codes)].astype(np.float64), bounds[:-1][length > 0])
            measure = pa.StructArray.from_arrays([pa.array(total), pa.array(length)], ["bits", "bytes"])
            found.append(pa.RecordBatch.from_arrays([*[batch.column(name) for name in columns], measure], [*columns, "_text"]))
        return pa.Table.from_batches(found)

    asked = dealt.groupBy("_chunk").applyInArrow(ask, "chunk long, task long, shard int, runs binary")
    tasks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((chunks - 1) // CHUNKS_PER_TASK).cast("long"))).alias("task")
    answers = (asked.groupBy("shard", "task").cogroup(model.longer.select("*", tasks).groupBy("shard", "task"))
               .applyInArrow(answer, "chunk long, runs binary, bits binary"))
    kind = StructType().add("bits", "double").add("bytes", "long")
    schema = StructType([*documents.select(columns).schema, StructField("_text", kind)])
    return dealt.groupBy("_chunk").cogroup(answers.groupBy("chunk")).applyInArrow(add_up, schema)


def counted_ids(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The doc_ids of the documents that give the model's counts: all trusted ones."""
    return documents.select("doc_id").join(trusted, "doc_id", "left_semi").distinct()


def measured_apart(documents: DataFrame, counted: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`with_information` of all documents, by the counts of all `counted` ones.

    No text is measured by its own counts: each counted document takes those of the other half of them,
    told apart by a hash of the doc_id.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    known = documents.join(counted, "doc_id", "left_semi")
    halves = [known.where(half == i) for i in (0, 1)]
    pairs = [(documents.join(counted, "doc_id", "left_anti"), known), (halves[0], halves[1]), (halves[1], halves[0])]
    return reduce(DataFrame.unionByName, [with_information(texts, learned(source.select("text")), columns) for texts, source in pairs])


def language_limits(held: DataFrame) -> DataFrame:
    """`usual` and `limit`, in bits per byte, of each language (_lang) of the held-out documents; null stands for all of them.

    The limit is their QUANTILE. With so few documents that it lies beyond the largest of them, it is
    estimated from their mean and spread, by Student's distribution.
    """
    held = held.select(F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias("_lang"), "_text")
    usual = checkpointed(held.groupBy("_lang").agg((F.sum("_text.bits") / F.sum("_text.bytes")).alias("usual")))
    own = held.withColumnRenamed("_lang", "_own").join(F.broadcast(usual), F.col("_own").eqNullSafe(F.col("_lang")))
    bits, n = shrunk(F.col("usual")), F.count("*")
    found = F.percentile_approx(bits, F.lit(QUANTILE), F.lit(10_000))
    z = NormalDist().inv_cdf(QUANTILE)
    beyond = F.avg(bits) + F.stddev_samp(bits) * (z + (z**3 + z) / (4 * F.greatest(n - 1, F.lit(1))))
    few = n * (1 - QUANTILE) < 1
    return checkpointed(own.groupBy("_lang", "usual").agg(F.when(few, F.greatest(found, beyond)).otherwise(found).alias("limit")))


def with_verdict(documents: DataFrame, trusted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The columns (all, if not given) of documents with the struct `_quality` (perplexity, limit, kept).

    `trusted` has the doc_ids of trusted documents. All of them give the model's counts, and all of them
    the limits (see :func:`measured_apart`). A text's perplexity, for each byte, is drawn towards that of its
    language's trusted texts by PRIOR_BYTES, since short texts vary more. Languages without
    trusted texts, and null, take the limit of all. Texts too short for one run of ORDER bytes,
    null among them, have no perplexity and are kept; so is everything if there is no trusted text.
    Repeated rows are judged each and alike. A text of any length is measured whole.
    """
    columns = columns or documents.columns
    trusted = trusted.select("doc_id").distinct()
    counted = small(checkpointed(counted_ids(documents, trusted)), BROADCAST_IDS)
    measured = stored(measured_apart(documents, counted, columns))
    held = measured.select("doc_id", "lang", "_text").where("_text.bytes > 0").join(trusted, "doc_id", "left_semi")
    limits = language_limits(checkpointed(held))
    known = F.broadcast(limits.where("_lang is not null").select("_lang", F.struct("usual", "limit").alias("_own")))
    rest = F.broadcast(limits.where("_lang is null").agg(F.first(F.struct("usual", "limit")).alias("_all")))
    usual, limit = (F.coalesce(f"_own.{name}", f"_all.{name}") for name in ("usual", "limit"))
    perplexity = F.when(F.col("_text.bytes") > 0, F.pow(F.lit(2.0), shrunk(usual)))
    quality = F.struct(perplexity.alias("perplexity"), F.pow(F.lit(2.0), limit).alias("limit"),
                       F.coalesce(perplexity <= F.pow(F.lit(2.0), limit), F.lit(True)).alias("kept"))
    return (measured.join(known, F.col("lang") == F.col("_lang"), "left").join(rest)
            .withColumn("_quality", quality).drop("_text", "_lang", "_own", "_all"))


def shrunk(usual: Column) -> Column:
    """Bits per byte, drawn towards the language's usual."""
    return (F.col("_text.bits") + PRIOR_BYTES * usual) / (F.col("_text.bytes") + PRIOR_BYTES)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not as toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_perplexities(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's perplexity, its language's limit and whether it is kept."""
    return with_verdict(documents, trusted_ids(labels), ["doc_id", "lang"]).select("doc_id", "lang", "_quality.*")
