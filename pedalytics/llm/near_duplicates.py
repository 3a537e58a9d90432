"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed, small
from pedalytics.llm.components import components
from pedalytics.llm.words import lists, mix, signed, slices, utf8, words

SHINGLE = 5
#: Values of a signature that make a chunk; one of them may differ.
CHUNK = 7
#: The chance that a pair right at the similarity threshold differs too much in every chunk.
MISSED = 1e-5
#: Bits of a text's parity, which bounds how many shingles two texts can share.
PARITY_BITS = 512
PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]


def chunks(percent: int) -> int:
    """How many chunks a signature needs to find pairs of that similarity."""
    same = percent / 100
    found = same**CHUNK + CHUNK * (1 - same) * same ** (CHUNK - 1)
    return math.ceil(math.log(MISSED) / math.log(1 - found)) if found < 1 else 1


def unshared() -> Column:
    """The least number of shingles that only one of the texts a and b has."""
    return sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITY), F.lit(0))


def can_link(percent: int) -> Column:
    """Whether texts a and b can share enough shingles, as far as sizes and parities tell."""
    return unshared() * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of SHINGLE words, or of all its words if fewer."""
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets)
    bounds = found.bounds(len(batch))
    seed = np.uint64(0x9FB21C651E98DF25)
    runs = np.zeros(max(len(found.hash) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        runs = runs * seed + found.hash[i:i + len(runs)]
    runs = mix(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE:
            sets.append(np.unique(runs[start:end - SHINGLE + 1]))
        else:
            whole = np.uint64(end - start)
            for one in found.hash[start:end]:
                whole = np.multiply(whole, seed, dtype=np.uint64) + one
            sets.append(mix(np.array([whole] if end > start else [], np.uint64)))
    return sets


def signatures(documents: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id, parity and keys of every document.

    The signature holds 16 bits of each of CHUNK * chunks minima. Every chunk gives CHUNK keys, each
    leaving out one value, so two signatures that differ in at most one value of some chunk share a
    key. By the pigeonhole principle all pairs that differ in fewer than twice as many values as
    there are chunks do. The parity has the bits that an odd number of shingles set.
    """
    count = chunks(percent)
    random = np.random.default_rng(5)
    factors, weights = (random.integers(0, 2**63, count * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
    names = random.integers(0, 2**63, count * CHUNK, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in slices(batches):
                sets = shingle_sets(batch)
                least = np.full((len(sets), len(factors)), 2**64 - 1, np.uint64)
                for row, shingles in enumerate(sets):
                    for start in range(0, len(shingles), 4096):
                        least[row] = np.minimum(least[row], (shingles[start:start + 4096, None] * factors).min(0))
                values = mix(least)
                parts = ((values & np.uint64(0xFFFF)) + np.uint64(1)) * weights
                chunk = parts.reshape(len(sets), count, CHUNK).sum(2, dtype=np.uint64)
                keys = mix((np.repeat(chunk, CHUNK, 1) - parts) ^ names)
                odd = np.array([np.bincount((x & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1 for x in sets], bool)
                parity = np.packbits(odd, axis=1).view(np.uint64)
                filled = np.array([len(x) > 0 for x in sets])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                    signed(np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64)),
                    lists(signed(keys[filled].ravel()), np.concatenate([[0], np.cumsum(filled)]) * len(factors)),
                    *[signed(np.ascontiguousarray(column)) for column in parity.T]],
                    ["doc_id", "n_shingles", "set_id", "keys", *PARITY])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_id long, keys array<long>, " + ", ".join(f"{p} long" for p in PARITY))


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole shingle sets are similar enough."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(signed(np.concatenate(sets)), np.cumsum([0, *map(len, sets)]))], ["id", "shingles"])

    ids = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = documents.select("doc_id", "text").join(small(ids), "doc_id").mapInArrow(read, "id long, shingles array<long>")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = 80, hub_rounds: int = 2) -> DataFrame:
    """Every document with its n_shingles, component_id and whether it is `kept`.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    `percent` hundredths; component_id is the smallest doc_id that links reach. Documents with equal
    sets are taken together first. Then each document is compared with one hub per round: every key has
    one, and the document takes the one that seems most similar. The first hubs are the documents
    that share keys with the most others, such as the original of many edited copies. That joins
    large groups without comparing all their pairs. What shares a key but is still in different
    components is compared pair by pair, unless the parities show that too few shingles can be shared.

    Documents without words are linked with nothing. Rows with a null doc_id are linked with
    nothing and have no component; rows that share a doc_id count as one document.
    """
    signed_documents = checkpointed(signatures(documents, percent))
    classes = signed_documents.where("doc_id is not null and n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.min_by("keys", "doc_id").alias("keys"))
    rows = classes.select("node", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    others = F.sum("nodes").over(Window.partitionBy("node"))  # a node has few keys
    rows = checkpointed(rows.join(shared, "key").select("node", "key", others.alias("others")))
    parities = checkpointed(signed_documents.where("doc_id is not null and n_shingles > 0")
                            .select(F.col("doc_id").alias("node"), "n_shingles", *PARITY).distinct())
    links = groups = None
    for turn in range(hub_rounds + 1):
        placed = rows.withColumn("group", F.col("node")) if groups is None else (
            rows.join(groups.withColumnRenamed("component", "group"), "node", "left")
            .withColumn("group", F.coalesce("group", "node")))
        first = -F.col("others") if turn == 0 else F.lit(0)
        chosen = F.struct(first, F.xxhash64("group", F.lit(turn)), F.xxhash64("node", F.lit(turn)), F.struct("node", "group").alias("row"))
        open_keys = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min(chosen).alias("hub"))
        open_keys = open_keys.where("low < high").select("key", F.col("hub.row").alias("hub"))
        placed = placed.join(open_keys, "key")
        if turn < hub_rounds:
            near = placed.where(F.col("group") != F.col("hub.group")).select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()
            left, right = (parities.select(*[F.col(c).alias(f"{c}_{side}") for c in parities.columns]) for side in "ab")
            near = (near.join(left, F.col("a") == F.col("node_a")).join(right, F.col("b") == F.col("node_b"))
                    .where(can_link(percent)))
            closest = F.struct(unshared() / (F.col("n_shingles_a") + F.col("n_shingles_b")), "b")
            pairs = near.groupBy("a").agg(F.min_by("b", closest).alias("b"))
        else:
            placed = placed.join(parities, "node")
            left, right = (placed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "group", "n_shingles", *PARITY)]) for side in "ab")
            pairs = left.join(right, "key").where((F.col("group_a") < F.col("group_b")) & can_link(percent)).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
        found = confirmed(checkpointed(pairs), documents, percent)
        links = checkpointed(found if links is None else links.union(found))
        groups = components(links)
    same = signed_documents.select("doc_id", "n_shingles", "set_id").join(
        classes.select("set_id", "node"), "set_id", "left")
    component = F.coalesce("component", "node", "doc_id")
    return (same.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
