"""Token sequences for training: documents cut into pieces and packed by vector best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pedalytics.llm.common import checkpointed
from pedalytics.llm.pieces import PieceCache, gather
from pedalytics.llm.words import slices, utf8, words

END = 1
SEQUENCE_TOKENS = 4096
#: Pieces that one task packs together; every such group wastes less than one sequence or so.
GROUP_PIECES = 16_384
#: Distinct words that a worker remembers: encoding a word takes far longer than looking it up.
KNOWN_WORDS = 1_000_000


@lru_cache(1)
def _word_ids(path: str) -> PieceCache:
    """The ids of words; a worker keeps them from one task to the next."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(found: list[bytes]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch([x.decode() for x in found], add_special_tokens=False)]

    return PieceCache(encode, KNOWN_WORDS)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every text and a final END, cut into pieces of at most `length` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids (little-endian unsigned
    32-bit). A null or empty text is the one token END. `tokenizer` is the path of a tokenizer
    file that all workers can read, for a lower-case vocabulary whose tokens never span white
    space: so each distinct word is encoded once per worker and looked up afterwards.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = _word_ids(tokenizer)
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found = words(data, offsets)
            flat, counts = cache.tokens(data, found.start, found.end, found.hash)
            tokens = np.concatenate([[0], np.cumsum(counts)])[found.bounds(len(batch))]
            ids = np.insert(flat, tokens[1:], END).astype("<u4")
            tokens = tokens + np.arange(len(tokens))
            sizes = np.diff(tokens)
            parts = -(-sizes // length)
            row = np.repeat(np.arange(len(batch)), parts)
            piece = gather(np.arange(parts.max()), np.zeros_like(parts), parts)
            begin = tokens[row] + piece * length
            end = np.minimum(begin + length, tokens[row + 1])
            blob = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.append(begin, end[-1]).astype(np.int32) * 4), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * length), pa.array(end - begin), blob],
                ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(demand: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, int]:
    """The bin of each item and the number of bins, by vector best fit.

    Items (rows of `demand`) go in order of falling size. Among the open bins with room for an item
    in every dimension, it takes the one whose residual after it has the smallest norm, each
    dimension weighted by its total demand over its capacity; if none has room, it opens a bin.
    """
    share = demand / capacity
    weight = share.sum(0)
    order = np.argsort(-(share * weight).sum(1), kind="stable")
    least = share.min(0)
    bins, free, names = np.zeros(len(demand), np.int64), np.zeros((64, demand.shape[1])), np.zeros(64, np.int64)
    used = opened = 0
    slack = 1e-9
    for item in order:
        left = free[:used] - share[item]
        fits = np.flatnonzero((left >= -slack).all(1))
        if len(fits):
            at = fits[np.argmin((left[fits] ** 2) @ weight)]
            free[at] = left[at]
        else:
            if used == len(free):
                free, names = np.concatenate([free, np.zeros_like(free)]), np.concatenate([names, np.zeros_like(names)])
            at, used = used, used + 1
            free[at], names[at] = 1 - share[item], opened
            opened += 1
        bins[item] = names[at]
        if (free[at] < least - slack).any():  # nothing fits there any more
            used -= 1
            free[at], names[at] = free[used], names[used]
    return bins, opened


def packed(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with a `length` of at most `tokens`.

    A sequence holds at most `tokens` tokens, `documents` pieces and an `attention` cost, the sum
    of its pieces' squared lengths; by default only the tokens bind. Pieces are dealt at random to
    groups of about GROUP_PIECES, each packed by itself, so no task grows with the table.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens**2], float)
    stored = checkpointed(pieces.withColumn("_deal", F.rand(7)))
    groups = max(1, round(stored.count() / GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        size = group["length"].to_numpy(float)
        bins, _ = best_fit(np.stack([size, np.ones_like(size), size**2], 1), capacity)
        group["sequence_id"] = group["_group"].to_numpy(np.int64) * GROUP_PIECES * 64 + bins
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="_group")

    dealt = stored.withColumn("_group", F.floor(F.col("_deal") * groups)).drop("_deal")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's pieces, the checksum of their ids and their places in the sequences."""
    pieces = token_pieces(documents, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(pieces)
