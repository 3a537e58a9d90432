"""Log probabilities of texts from n-gram counts in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed
from pedalytics.llm.language import fold
from pedalytics.llm.words import lists, mix, signed, slices, utf8, words

#: The token at the end of each text, which is also what the first word follows.
END = np.uint64(0x5851F42D4C957F2D)
#: Counts are kept as the number of times this factor goes into them.
FACTOR = 1.5
LEVELS = 64
BITS_PER_ENTRY, PROBES = 8, 4
#: A filter up to this size is sent to all workers; a larger one stays in segments, to which the n-grams are sent.
FILTER_BYTES = 256 << 20
SEGMENTS = 512
#: Words with exact counts sent to all workers; the counts of rarer ones are joined.
HEAD_WORDS = 1 << 18
#: Text whose n-grams are counted together before they are sent on.
COUNTED_BYTES = 16 << 20
#: Weight of a word's own frequency against what followed the word before it.
PRIOR = 200.0


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with an END after each text, and the bounds of the texts."""
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets)
    bounds = found.bounds(len(batch))
    return np.insert(found.hash, bounds[1:], END), bounds + np.arange(len(bounds))


def pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and the hash of both."""
    before = np.concatenate([[END], hashes[:-1]]).astype(np.uint64)
    return before, mix(before * np.uint64(0xD1342543DE82EF95) + hashes)


def tallied(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(parts), return_counts=True)


def word_counts(training: DataFrame) -> DataFrame:
    """word (hash) and n for every token of the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            found, n = tallied([tokens(part)[0] for part in slices([batch])])
            yield pa.RecordBatch.from_arrays([signed(found), pa.array(n)], ["word", "n"])

    return training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def by_segment(grams: np.ndarray) -> list[tuple[int, int, int]]:
    """Of sorted n-grams, each segment that has any, and where they begin and end."""
    bounds = np.searchsorted(grams, np.arange(SEGMENTS, dtype=np.uint64) << np.uint64(55)).tolist() + [len(grams)]
    return [(i, bounds[i], bounds[i + 1]) for i in range(SEGMENTS) if bounds[i] < bounds[i + 1]]


def count_filter(training: DataFrame) -> DataFrame:
    """The filter: segment and its bits, BITS_PER_ENTRY for each entry however many there are.

    An n-gram with a count of FACTOR**q or more is entered with each level up to q, so its count is
    read by asking for one level after the other. An n-gram's hash says which segment it belongs to.
    Each segment is one task's work: it adds up the counts sent to it and sets their bits.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            parts = []
            for part in slices([batch]):
                hashes, _ = tokens(part)
                parts += [hashes, pairs(hashes)[1]]
            found, n = tallied(parts)
            kept = by_segment(found)
            small = np.minimum(n, 2**32 - 1).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in kept], pa.int32()), pa.array([found[a:b].tobytes() for _, a, b in kept], pa.binary()),
                 pa.array([small[a:b].tobytes() for _, a, b in kept], pa.binary())], ["segment", "grams", "counts"])

    def build(group: pd.DataFrame) -> pd.DataFrame:
        found, inverse = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in group["grams"]]), return_inverse=True)
        n = np.bincount(inverse, np.concatenate([np.frombuffer(x, "<u4") for x in group["counts"]]))
        level = np.minimum(np.floor(np.log(n) / np.log(FACTOR) + 1e-9), LEVELS - 1).astype(np.int64)
        size = -(-int((level + 1).sum()) * BITS_PER_ENTRY // 8)
        bits = np.zeros(size * 8, bool)
        for q in range(level.max() + 1):
            for probe in range(PROBES):
                bits[place(found[level >= q], q, probe, size)] = True
        return pd.DataFrame({"segment": group["segment"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return (training.select("text").mapInArrow(count, "segment int, grams binary, counts binary")
            .groupBy("segment").applyInPandas(build, "segment int, bits binary"))


def joined(segments: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The filter's bytes in one array and where each segment begins."""
    found = {row["segment"]: row["bits"] for row in segments.collect()}
    parts = [found.get(i, b"\0") for i in range(SEGMENTS)]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def place(grams: np.ndarray, level: int, probe: int, size: int | np.ndarray) -> np.ndarray:
    """The bit that an n-gram's level sets for a probe, in a segment of `size` bytes."""
    drawn = mix(grams + np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(24)
    return (drawn % (np.asarray(size).astype(np.uint64) * np.uint64(8))).astype(np.int64)


def read_counts(grams: np.ndarray, bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The approximate count of each n-gram: the middle of its level, 0 if it has none."""
    levels = np.zeros(len(grams), np.int64)
    segment = (grams >> np.uint64(55)).astype(np.int64)
    start, size = starts[segment], np.diff(starts)[segment]
    left = np.arange(len(grams))
    for level in range(LEVELS):
        for probe in range(PROBES):
            at = place(grams[left], level, probe, size[left])
            left = left[(bits[start[left] + (at >> 3)] >> (at & 7).astype(np.uint8) & 1).astype(bool)]
        if not len(left):
            break
        levels[left] = level + 1
    low = np.ceil(FACTOR ** np.arange(LEVELS + 1) - 1e-9)
    middles = np.concatenate([[0], (low[:-1] + np.maximum(low[1:] - 1, low[:-1])) / 2])
    return middles[levels]


def grams_of(batch: pa.RecordBatch) -> np.ndarray:
    """The different words and pairs of the texts, sorted."""
    found = []
    for part in slices([batch]):
        hashes, _ = tokens(part)
        found += [hashes, pairs(hashes)[1]]
    return np.unique(np.concatenate(found))


def one_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
                                       for column in table.columns], table.column_names)


def scored_by_shuffle(documents: DataFrame, segments: DataFrame, score: Callable, schema: str) -> DataFrame:
    """The scores of all texts with a filter of any size.

    Texts are dealt into chunks. Each chunk sends its different n-grams to their segments, gets their
    counts back and is scored with them, so no task holds more than one segment or one chunk.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-size // COUNTED_BYTES) or 1)).alias("chunk")
    texts = documents.select("doc_id", F.col("text").cast("string"), chunk)

    def ask(table: pa.Table) -> pa.Table:
        grams = grams_of(one_batch(table))
        kept = by_segment(grams)
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(kept), pa.int64()), "segment": pa.array([i for i, _, _ in kept], pa.int32()),
                         "grams": pa.array([grams[a:b].tobytes() for _, a, b in kept], pa.binary())})

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        bits = np.frombuffer(segment["bits"][0].as_py() if len(segment) else b"", np.uint8)
        starts = np.zeros(SEGMENTS + 1, np.int64)
        if len(asked):
            starts[asked["segment"][0].as_py() + 1:] = len(bits)
        counts = [read_counts(np.frombuffer(x.as_py(), np.uint64), bits, starts).tobytes() if len(bits) else bytes(len(x.as_py()))
                  for x in asked["grams"]]
        return pa.table({"chunk": asked["chunk"], "segment": asked["segment"], "counts": pa.array(counts, pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = one_batch(table)
        grams = grams_of(batch)
        parts = sorted(zip(answers["segment"].to_pylist(), answers["counts"].to_pylist(), strict=True))
        counts = np.frombuffer(b"".join(part for _, part in parts), np.float64)
        return pa.Table.from_batches([score(part, lambda wanted: counts[np.searchsorted(grams, wanted)]) for part in slices([batch])])

    asked = texts.groupBy("chunk").applyInArrow(ask, "chunk long, segment int, grams binary")
    answers = (asked.groupBy("segment").cogroup(segments.groupBy("segment"))
               .applyInArrow(answer, "chunk long, segment int, counts binary"))
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, schema)


def scored(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Every text's n_tokens, n_known, train_tokens, base_score and score, learned from `training`.

    base_score adds up the log10 probabilities of the words alone, from exact counts. score gives a
    word the count of it after the word before, mixed with its own frequency; all those counts come
    from the filter. A null text has the one token END. Without training texts every word is new.
    """
    vocabulary = checkpointed(word_counts(training))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spread = vocabulary.groupBy("n").count().orderBy(F.desc("n")).limit(HEAD_WORDS).toPandas()
    fits = spread[spread["count"].cumsum() <= HEAD_WORDS]["n"]
    least = int(fits.min()) if len(fits) else 2**62
    head = vocabulary.where(F.col("n") >= least).toPandas()
    known, n = head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64)
    order = np.argsort(known)
    segments = checkpointed(count_filter(training))
    whole = (segments.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= FILTER_BYTES
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((known[order], n[order], *(joined(segments) if whole else ())))
    below = total + 0.5 * (distinct + 1)

    def score(batch: pa.RecordBatch, counts: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        known, n = shared.value[:2]
        hashes, bounds = tokens(batch)
        before, both = pairs(hashes)
        words, word = np.unique(hashes, return_inverse=True)
        grams, gram = np.unique(both, return_inverse=True)
        at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
        exact = np.where(known[at] == words, n[at], 0) if len(known) else np.zeros(len(words), np.int64)
        count = counts(words)
        context = count[np.searchsorted(words, before)]
        together = np.minimum(counts(grams)[gram], context)
        own = (count[word] + 0.5) / below
        model = np.log10((together + PRIOR * own) / (context + PRIOR))
        found = exact[word]
        rare = found == 0
        base = np.where(rare, 0, np.log10((found + 0.5) / below))
        cut = bounds[:-1]
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat((~rare).astype(np.int64), cut)),
            pa.array(np.add.reduceat(base, cut)), pa.array(np.add.reduceat(model, cut)),
            lists(signed(hashes[rare]), np.concatenate([[0], np.cumsum(rare)])[bounds])],
            ["doc_id", "n_tokens", "head_known", "head_score", "score", "rare"])

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, starts = shared.value[2:]
        for batch in slices(batches):
            yield score(batch, lambda grams: read_counts(grams, bits, starts))

    schema = "doc_id long, n_tokens long, head_known long, head_score double, score double, rare array<long>"
    parts = (documents.select("doc_id", "text").mapInArrow(score_all, schema) if whole
             else scored_by_shuffle(documents, segments, score, schema))
    parts = checkpointed(parts.withColumn("row", F.monotonically_increasing_id()))
    shared.destroy()  # the scores are stored
    tail = vocabulary.where(F.col("n") < least)
    rare = (parts.select("row", F.explode("rare").alias("word")).join(tail, "word", "left").groupBy("row").agg(
        F.count("n").alias("tail_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(below))).alias("tail_score")))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("head_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_score") + F.coalesce("tail_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(documents: DataFrame) -> DataFrame:
    """Scores of all documents, learned from four fifths of them."""
    held_out = fold(5) == 1
    return scored(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
