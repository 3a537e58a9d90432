"""Removal of repeated lines by an exact set-similarity join of their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed, small, stored
from pedalytics.llm.pieces import gather
from pedalytics.llm.words import lists, mix, signed, slices, utf8, words

#: Words share this many counters, so the table of counts is small however many words there are.
COUNTER_BITS = 20
#: Keys by which a line finds a hub, each from the least of its words in KEY_WORDS random orders.
HUB_KEYS = 4
KEY_WORDS = 3
#: Lines with the same key that can be hubs, each the first of a random part of them.
HUBS = 2


def word_ranks(documents: DataFrame) -> np.ndarray:
    """How common the words of each counter are in all texts, from 0 to 255 on a log scale."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in slices(batches):
            total += np.bincount((words(*utf8(batch.column("text"))).hash >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["counter", "n"])

    found = (documents.select("text").mapInArrow(count, "counter long, n long").groupBy("counter")
             .agg(F.least(F.lit(255), F.floor(4 * F.log2(F.sum("n")))).alias("rank")).toArrow())
    ranks = np.zeros(1 << COUNTER_BITS, np.uint8)
    ranks[found["counter"].to_numpy()] = found["rank"].to_numpy().astype(np.uint8)
    return ranks


@dataclass
class LineSets:
    """The different words of each line, rarest first: words of line i lie between its bounds."""

    row: np.ndarray
    line: np.ndarray
    bounds: np.ndarray
    words: np.ndarray


def line_sets(batch: pa.RecordBatch, ranks: np.ndarray) -> LineSets:
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets)
    rank = ranks[(found.hash >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
    word = rank << np.uint64(56) | found.hash & np.uint64(2**56 - 1)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    firsts = breaks[offsets] + np.arange(len(offsets))  # every text begins a line
    line = breaks[found.start] + found.row
    order = np.argsort(word)
    order = order[np.argsort(line[order].astype(np.uint16 if firsts[-1] < 65536 else np.int64), kind="stable")]
    word, line = word[order], line[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
    word, line = word[new], line[new]
    names, starts = np.unique(line, return_index=True)
    row = np.searchsorted(firsts, names, "right") - 1
    return LineSets(row, names - firsts[row], np.append(starts, len(word)), word)


def described_lines(documents: DataFrame, ranks: Broadcast, percent: int) -> DataFrame:
    """doc_id, line, set_id, n, parity (two longs), hub keys and prefix of every line with a word.

    Two lines whose similarity is at least `percent` hundredths share a word of their prefixes,
    the rarest fifth or so of their words. The parity has the bits that an odd number of words set,
    which bounds how many words two lines share. Lines of so few words that one more or less is too
    much match equal sets only, which set_id tells, so they have no keys and no prefix.
    """
    seeds = np.random.default_rng(3).integers(0, 2**63, (HUB_KEYS, KEY_WORDS), dtype=np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = line_sets(batch, ranks.value)
            size = np.diff(sets.bounds)
            if not len(size):
                continue
            start = sets.bounds[:-1]
            names = np.add.reduceat(mix(sets.words), start)
            bit, half = np.uint64(1) << (sets.words & np.uint64(63)), sets.words >> np.uint64(6) & np.uint64(1)
            parities = [np.bitwise_xor.reduceat(np.where(half == i, bit, np.uint64(0)), start) for i in range(2)]
            joined = size * (100 - percent) >= percent
            prefix = np.where(joined, size - -(-size * percent // 100) + 1, 0)
            rare = gather(sets.words, start[joined], prefix[joined]).astype(np.uint32).view(np.int32)
            least = [[np.minimum.reduceat(mix(sets.words ^ seed), start)[joined] for seed in orders] for orders in seeds]
            keys = np.stack([mix(sum(x * np.uint64(2 * i + 1) for i, x in enumerate(one))) for one in least], 1).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(sets.row)), pa.array(sets.line), signed(names), pa.array(size),
                *map(signed, parities), lists(signed(keys), np.concatenate([[0], np.cumsum(joined * HUB_KEYS)])),
                lists(pa.array(rare), np.concatenate([[0], np.cumsum(prefix)]))],
                ["doc_id", "line", "set_id", "n", "parity", "parity2", "keys", "prefix"])

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        describe, "doc_id long, line long, set_id long, n long, parity long, parity2 long, keys array<long>, prefix array<int>")


def confirmed(pairs: DataFrame, documents: DataFrame, ranks: Broadcast, percent: int) -> DataFrame:
    """The later lines (doc_id, line) of those pairs whose whole word sets are similar enough."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = line_sets(batch, ranks.value)
            wanted = [np.array(x) for x in batch.column("lines").to_pylist()]
            kept = np.flatnonzero([line in wanted[row] for row, line in zip(sets.row, sets.line, strict=True)])
            size = np.diff(sets.bounds)[kept]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(sets.row[kept])), pa.array(sets.line[kept]),
                lists(signed(gather(sets.words, sets.bounds[kept], size)), np.concatenate([[0], np.cumsum(size)]))],
                ["doc_id", "line", "words"])

    pairs = checkpointed(pairs)
    places = pairs.select(F.explode(F.array("earlier", "later")).alias("at")).select("at.*")
    needed = checkpointed(places.groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    sets = (documents.select("doc_id", "text").join(small(needed), "doc_id").mapInArrow(read, "doc_id long, line long, words array<long>")
            .select(F.struct("doc_id", "line").alias("at"), "words"))
    both = (pairs.join(sets.select(F.col("at").alias("earlier"), F.col("words").alias("a")), "earlier")
            .join(sets.select(F.col("at").alias("later"), F.col("words").alias("b")), "later"))
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("later").distinct()


def could_match(percent: int) -> Column:
    """Whether lines a and b can be similar enough, by their sizes and by the words they can share."""
    both = F.col("a.n") + F.col("b.n")
    odd = sum((F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in ("parity", "parity2")), F.lit(0))
    return ((100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            & ((both - odd) * (100 + percent) >= 2 * percent * both))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id and `removed`, the numbers (from 0) of its lines that match an earlier line.

    Lines match if the Jaccard similarity of their word sets is at least `percent` hundredths.
    Earlier means in a document with a smaller doc_id or further up in the same one; it does not
    matter whether the earlier line is removed itself. Lines with equal sets are taken together.
    The others are first compared with a hub, one of the first lines that share a key with
    them; those without a match by then meet every earlier line with which they share a word of
    their prefixes, as far as sizes, positions and parities allow a match.

    Rows with a null doc_id take no part; rows that share a doc_id count as one document.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(word_ranks(documents))
    lines = stored(described_lines(documents, ranks, percent))
    place = F.struct("doc_id", "line")
    firsts = checkpointed(lines.groupBy("set_id").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                          .where("copies > 1").select("set_id", "first"))
    classes = (lines.withColumn("at", place).join(small(firsts), "set_id", "left")
               .where(F.col("first").isNull() | (F.col("first") == F.col("at"))))
    by_key = classes.select("at", "n", "parity", "parity2", F.explode("keys").alias("key"))
    shared = checkpointed(by_key.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key"))
    by_key = stored(by_key.join(small(shared), "key"))
    line, draw = F.struct("at", "n", "parity", "parity2"), F.pmod(F.xxhash64("at"), F.lit(HUBS))
    drawn = F.array_compact(F.array(*[F.min(F.when(draw == i, line)) for i in range(HUBS)]))
    hubs = by_key.groupBy("key").agg(drawn.alias("hubs")).select("key", F.inline("hubs"))
    near = (by_key.alias("b").join(hubs.alias("a"), "key")
            .where((F.col("a.at") < F.col("b.at")) & could_match(percent))
            .groupBy(F.col("b.at").alias("later")).agg(F.min("a.at").alias("earlier")))
    matched = checkpointed(confirmed(near, documents, ranks, percent))
    open_lines = classes.join(small(matched.withColumn("done", F.lit(True))), F.col("at") == F.col("later"), "left")
    words_at = open_lines.select("at", "n", "parity", "parity2", F.coalesce("done", F.lit(False)).alias("done"), F.posexplode("prefix").alias("place", "word"))
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    far_enough = rest * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    # Both sides need the same columns and no filter of their own, so Spark shuffles the words once for both.
    shorter = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.at") < F.col("b.at")))
    later_is_open = F.when(F.col("a.at") < F.col("b.at"), ~F.col("b.done")).otherwise(~F.col("a.done"))
    pairs = (words_at.alias("a").join(words_at.alias("b"), (F.col("a.word") == F.col("b.word")) & shorter
                                      & later_is_open & far_enough & could_match(percent))
             .select(F.least("a.at", "b.at").alias("earlier"), F.greatest("a.at", "b.at").alias("later")).distinct())
    matched = checkpointed(matched.union(confirmed(pairs, documents, ranks, percent)))
    alike = checkpointed(classes.join(small(matched), F.col("at") == F.col("later")).select("set_id").distinct())
    copies = lines.join(small(firsts), "set_id").where(place != F.col("first"))
    gone = copies.select("doc_id", "line").union(lines.join(small(alike), "set_id").select("doc_id", "line"))
    return gone.groupBy("doc_id").agg(F.collect_set(F.col("line").cast("int")).alias("removed"))


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with their repeated lines taken out of `text`, and `_removed`, how many those are."""
    removed = checkpointed(repeated_lines(documents, percent).withColumnsRenamed({"doc_id": "_id", "removed": "_gone"}))
    split = documents.join(small(removed), F.col("doc_id") == F.col("_id"), "left").withColumn("_lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.col("_lines")[i]), "\n"))
    return split.withColumns({"text": text, "_removed": F.coalesce(F.size("_gone"), F.lit(0))}).drop("_id", "_gone", "_lines")


def document_lines(documents: DataFrame) -> DataFrame:
    """Every document's text without repeated lines, and how many were removed."""
    return without_repeated_lines(documents.select("doc_id", "text")).select("doc_id", F.col("_removed").alias("n_removed"), "text")
