"""Removal of passages that occurred before: runs of words as edges of a De Bruijn graph.

Every run of WINDOW words is an edge. The edges of a text that share an anchor, the run of SEED words
with the smallest hash inside them, follow each other without a branch and make a path. Equal edges
have equal anchors, so only paths whose anchor occurs again can hold repeated edges; the others end
there. Equal paths become one, and only different paths of one anchor, where the graph branches, are
opened into their edges. The first place of each edge then tells which spans repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed, small
from pedalytics.llm.pieces import gather
from pedalytics.llm.words import Words, lists, mix, signed, slices, utf8, words

WINDOW = 20
SEED = 6
#: Anchors, and documents with removed words, that are sent to all workers; more are joined by a shuffle.
BROADCAST_ANCHORS = 4_000_000
BROADCAST_BYTES = 64 << 20


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` words."""
    found = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i in range(length):
        found = found * np.uint64(0x9FB21C651E98DF25) + hashes[i:i + len(found)]
        found = mix(found) if i % 8 == 7 else found
    return mix(found)


def anchored(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First edge, number of edges and anchor of each path; edges are named by their first word."""
    seeds = runs(found.hash, SEED)
    count = max(len(found.hash) - WINDOW + 1, 0)
    inside = found.row[:count] == found.row[WINDOW - 1:] if count else np.zeros(0, bool)
    span = WINDOW - SEED + 1
    least = seeds[:count].copy()
    for i in range(1, span):
        np.minimum(least, seeds[i:i + count], out=least)
    place = np.zeros(count, np.int64)
    for i in range(span - 1, -1, -1):  # of equal anchors the first counts
        same = seeds[i:i + count] == least
        place[same] = np.flatnonzero(same) + i
    edges = np.flatnonzero(inside)
    starts = np.flatnonzero((np.diff(edges, prepend=-2) > 1) | (np.diff(place[edges], prepend=-1) != 0))
    return edges[starts], np.diff(np.append(starts, len(edges))), least[edges[starts]]


def anchors(documents: DataFrame) -> DataFrame:
    """The anchors that occur at two places or more."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, times = np.unique(anchored(words(*utf8(batch.column("text")), fold=False))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(found), pa.array(times)], ["anchor", "times"])

    counts = documents.select("text").mapInArrow(read, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times"))
    return counts.where("times > 1").select("anchor")


def paths(documents: DataFrame) -> DataFrame:
    """doc_id, copy, start, anchor and edges (hashes) of every path of each text.

    `copy` tells different texts of one doc_id apart.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(*utf8(batch.column("text")), fold=False)
            first, count, anchor = anchored(found)
            row = found.row[first]
            edges = runs(found.hash, WINDOW).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("copy").take(pa.array(row)),
                 pa.array((first - found.bounds(len(batch))[row]).astype(np.int32)), signed(anchor),
                 lists(pa.array(gather(edges, first, count)), np.append(0, np.cumsum(count)))], ["doc_id", "copy", "start", "anchor", "edges"])

    return documents.select("doc_id", numbered().alias("copy"), "text").mapInArrow(
        read, "doc_id long, copy short, start int, anchor long, edges array<long>")


def numbered():
    """A short number of the text, to tell rows with the same doc_id apart."""
    return F.shiftright(F.hash("text"), 16).cast("short")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, copy and `spans`: first word and number of words of every span that occurred before."""
    known = checkpointed(anchors(documents))
    found = checkpointed(paths(documents).join(small(known, BROADCAST_ANCHORS), "anchor", "left_semi"))
    place = F.struct("doc_id", "copy", "start").alias("place")
    different = found.groupBy("anchor", "edges").agg(F.min(place).alias("place"))
    opened = different.select("anchor", "place", F.posexplode("edges").alias("step", "edge"))
    first = opened.groupBy("anchor", "edge").agg(
        F.min(F.struct("place.doc_id", "place.copy", (F.col("place.start") + F.col("step")).alias("start"))).alias("place"))
    own = found.select("doc_id", "copy", F.struct("start", F.size("edges").alias("count")).alias("path")).union(
        first.select("place.doc_id", "place.copy", F.struct("place.start", F.lit(0))))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [repeated(*[column.to_numpy() for column in one.values.flatten()]) for one in batch.column("paths")]
            flat = np.concatenate([np.zeros((0, 2), np.int32), *held])
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "count"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), lists(pairs, np.cumsum([0, *map(len, held)]))],
                                             ["doc_id", "copy", "spans"])

    return (own.groupBy("doc_id", "copy").agg(F.collect_list("path").alias("paths"))
            .mapInArrow(spans, "doc_id long, copy short, spans array<struct<start: int, count: int>>").where("size(spans) > 0"))


def repeated(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Spans of words under a text's edges, less the edges (with count 0) that occur there first."""
    held, first = count > 0, start[count == 0]
    every = np.arange(start.max() + count.max() + 1)
    edges = np.setdiff1d(gather(every, start[held], count[held]), first)
    heads = np.flatnonzero(np.diff(edges, prepend=-WINDOW - 1) > WINDOW)
    last = np.append(heads[1:], len(edges)) - 1
    return np.stack([edges[heads], edges[last] + WINDOW - edges[heads]], 1).astype(np.int32) if len(edges) else np.zeros((0, 2), np.int32)


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and `text`: the words left, with one space between them.

    A word goes if it lies in a run of WINDOW words that also starts earlier: in a document with a smaller
    doc_id or further up in the same one. All is judged on the texts as they come. Null counts as a
    text without words. A missing doc_id counts as the smallest. Rows that repeat another whole row's
    doc_id and text count as that document and give the same result; different texts of one doc_id
    are different documents.
    """
    found = checkpointed(repeated_spans(documents))
    size = found.agg(F.sum(F.size("spans") * 8 + 32)).first()[0] or 0
    found = F.broadcast(found) if size <= BROADCAST_BYTES else found
    rows = documents.select("doc_id", "text", numbered().alias("copy"))
    rows = rows.join(found.withColumnsRenamed({"doc_id": "id", "copy": "number"}),
                     F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("number")), "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found = words(data, offsets, fold=False)
            bounds = found.bounds(len(batch))
            spans = batch.column("spans")
            pairs = spans.flatten()
            row = np.repeat(np.arange(len(batch)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            begin = bounds[row] + pairs.field("start").to_numpy()
            change = np.zeros(len(found.row) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + pairs.field("count").to_numpy(), -1)
            kept = np.cumsum(change)[:-1] == 0
            size = found.end[kept] - found.start[kept] + 1
            text = gather(np.append(data, np.uint8(32)), found.start[kept], size)
            text[np.cumsum(size) - 1] = 32
            left = np.diff(np.append(0, np.cumsum(kept))[bounds])
            ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(left))]
            whole = [text[a:max(a, b - 1)].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            n = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(n - left), pa.array(whole, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return rows.select("doc_id", "text", "spans").mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")
