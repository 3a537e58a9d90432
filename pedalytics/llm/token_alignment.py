"""Where the tokens of two tokenizers meet: groups between shared cuts, and overlapping tokens."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed, small, stored
from pedalytics.llm.pieces import PieceCache
from pedalytics.llm.words import lists, slices, span_hashes, utf8

Tokens = tuple[np.ndarray, np.ndarray]
#: Id pairs with their counts that are sent to all workers; with more, the counts are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000


def byte_level_tokens(path: str) -> tuple[Callable[[list[bytes]], list[list[int]]], list[bytes]]:
    """The encoder and the bytes of each token of a byte-level BPE file of the tokenizers library."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # printable bytes stand for themselves, all others for the characters from 256 on, in order
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    held = [b""] * (1 + max(vocabulary.values()))
    for token, number in vocabulary.items():
        held[number] = bytes(byte[x] for x in token) if all(x in byte for x in token) else token.encode()
    return lambda found: [x.ids for x in tokenizer.encode_batch([x.decode() for x in found], add_special_tokens=False)], held


def piece_tokens(path: str) -> tuple[Callable[[list[bytes]], list[list[int]]], list[bytes]]:
    """The same for a model of the sentencepiece library, which itself puts a space before a text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    held = []
    for number in range(len(model)):
        piece = model.id_to_piece(number)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        held.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
    return lambda found: model.encode([x[1:].decode() for x in found], num_threads=1), held


class Tokenized:
    """A tokenizer whose ids of each distinct part of text are remembered."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], held: list[bytes]) -> None:
        def faithful(found: list[bytes]) -> list[list[int]]:
            """Ids whose bytes give the text, else none, so that the lengths show the difference."""
            return [ids if b"".join([held[i] for i in ids]) == text else [] for text, ids in zip(found, encode(found), strict=True)]

        self.size = np.array([len(x) for x in held])
        self.cache = PieceCache(faithful)


def parts(data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of parts that both tokenizers encode one by one as they do within the text.

    Texts begin at `heads` with a space. A part begins at each text and at each space after a visible
    ASCII character or a two-byte letter: no token of either kind reaches from a letter over a space.
    A text's last byte is no part of its own, since a lone space would be an empty text.
    """
    before, two_before = (np.concatenate([np.zeros(n, np.uint8), data[:-n]])[:len(data)] for n in (1, 2))
    visible = (before > 32) & (before < 127) | (before >= 128) & (two_before >= 0xC3) & (two_before < 0xE0)
    begins = visible & (data == 32)
    begins[heads[1:] - 1] = False
    begins[-1:] = False
    begins[heads] = True
    start = np.flatnonzero(begins)
    return start, np.append(start[1:], len(data))


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indexes into `a` of the ends that `b` has too; both ascend and have the last one in common.

    Divide and conquer: every open interval looks for the first common end from its middle on, by
    bisecting b for a's end and a for b's in turn. The cut leaves an interval on each side; without
    one only the part before the middle stays open. All open intervals take each step together.
    """
    cuts = np.zeros(len(a), bool)
    low, high = np.array([0]), np.array([len(a)])
    while len(low):
        middle = (low + high) // 2
        found = np.full(len(low), -1)
        seeking, at = np.arange(len(low)), middle
        while len(seeking):
            other = b[np.searchsorted(b, a[at])]
            same = other == a[at]
            found[seeking[same]] = at[same]
            seeking, at = seeking[~same], np.searchsorted(a, other[~same])
            inside = at < high[seeking]
            seeking, at = seeking[inside], at[inside]
        cut = found >= 0
        cuts[found[cut]] = True
        low, high = np.concatenate([low, found[cut] + 1]), np.concatenate([middle, high[cut]])
        low, high = low[low < high], high[low < high]
    return np.flatnonzero(cuts)


def aligned(a: Tokens, b: Tokens, rows: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Groups per row, their checksums, and the ids and rows of overlapping tokens.

    `a` and `b` are the ids and ends of all tokens in a row, `rows` the ends of the texts; `texts`
    has how each id is written at the start of and within its part of a group.
    """
    (a_ids, a_ends), (b_ids, b_ends) = a, b
    cut = shared_cuts(a_ends, b_ends)
    b_cut = np.searchsorted(b_ends, a_ends[cut])
    groups = np.diff(np.searchsorted(a_ends[cut], rows, "right"), prepend=0)
    a_group = np.searchsorted(cut, np.arange(len(a_ids)))
    b_group = np.searchsorted(b_cut, np.arange(len(b_ids)))
    written = np.empty(len(a_ids) + len(b_ids), np.int64)
    first = np.diff(a_group, prepend=-1) > 0
    written[np.arange(len(a_ids)) + np.append(0, b_cut + 1)[a_group]] = a_ids * 4 + np.where(first, 0, 1)
    first = np.diff(b_group, prepend=-1) > 0
    written[np.arange(len(b_ids)) + cut[b_group] + 1] = b_ids * 4 + np.where(first, 2, 3)
    text = texts.take(pa.array(written))
    places = np.frombuffer(text.buffers()[1], np.int64)[:len(written) + 1]
    bounds = places[np.append(0, np.searchsorted(a_ends, rows, "right") + np.searchsorted(b_ends, rows, "right"))]
    data = memoryview(text.buffers()[2] or b"")
    sums = [sha256(data[start + 1:end]).hexdigest() for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    # each end closes the overlap of one token of a with one of b; shared ends count once
    alone = np.ones(len(a_ids), bool)
    alone[cut] = False
    left = np.concatenate([np.searchsorted(a_ends, b_ends), np.flatnonzero(alone)])
    right = np.concatenate([np.arange(len(b_ids)), np.searchsorted(b_ends, a_ends[alone])])
    return groups, sums, a_ids[left], b_ids[right], np.searchsorted(rows, a_ends[left])


def alignments(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256, and the overlapping id pairs with how often each occurs.

    `byte_level` and `pieces` are the paths of two tokenizer files that all workers can read. A text
    is encoded with a space before it. Null and empty texts, and those whose tokens don't give the
    same bytes back, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = Tokenized(*byte_level_tokens(byte_level)), Tokenized(*piece_tokens(pieces))
        most = max(len(a.size), len(b.size))
        texts = pa.array([f"{mark}{i}" for i in range(most) for mark in ";,|,"], pa.large_string())
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            filled = np.flatnonzero(np.diff(offsets))
            data = np.insert(data, offsets[filled], 32)
            ends = offsets[filled + 1] + np.arange(1, len(filled) + 1)
            start, end = parts(data, np.append(0, ends)[:-1])
            hashes = span_hashes(data, start, end)
            counts = np.zeros((len(batch), 2), np.int64)
            tokens, whole = [], np.ones(len(filled), bool)
            for side in (a, b):
                ids, per_part = side.cache.tokens(data, start, end, hashes)
                per_row = np.diff(np.append(0, np.cumsum(per_part))[np.searchsorted(start, np.append(0, ends))])
                size = side.size[ids]
                row = np.repeat(np.arange(len(filled)), per_row)
                whole &= np.bincount(row, size, len(filled)) == np.diff(ends, prepend=0)
                tokens.append((ids.astype(np.int64), size, row, per_row))
            for column, (_, _, _, per_row) in enumerate(tokens):
                counts[filled[whole], column] = per_row[whole]
            kept = [(ids[whole[row]], np.cumsum(size[whole[row]])) for ids, size, row, _ in tokens]
            groups, sums = np.zeros(len(batch), np.int64), [""] * len(batch)
            pairs, times, bounds = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(batch) + 1, np.int64)
            if whole.any():
                found, texts_sums, left, right, row = aligned(*kept, np.cumsum(np.diff(ends, prepend=0)[whole]), texts)
                groups[filled[whole]] = found
                for index, one in zip(filled[whole].tolist(), texts_sums, strict=True):
                    sums[index] = one
                codes, times = np.unique((filled[whole][row] * most + left) * most + right, return_counts=True)
                pairs = codes % most**2
                bounds = np.searchsorted(codes // most**2, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x) for x in counts.T], pa.array(groups), pa.array(sums),
                 lists(pa.array(pairs // most), bounds), lists(pa.array(pairs % most), bounds), lists(pa.array(times), bounds)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "times"])

    return documents.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<long>, b array<long>, times array<long>")


def token_alignment(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers match in each text.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between the cuts that both share),
    n_links (pairs of overlapping tokens), n_best (links to the id that the first tokenizer's id meets in
    most documents, ties included), count_sum (the documents that hold each link's id pair, added up) and
    groups_sha256. Every row counts as a document of its own, repeated and null doc_ids too.
    """
    rows = stored(alignments(documents, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    counts = checkpointed(counts)
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    totals = links.join(small(counts, BROADCAST_PAIRS), ["a", "b"]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")
