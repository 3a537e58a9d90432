"""Byte-level BPE: vectorised splitting into pieces, cached pair merging, and decoding."""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.pieces import PieceCache, gather
from pedalytics.llm.words import slices, span_hashes, utf8

# Classes of code points. An apostrophe that 's, 't, 'm, 'd or 're, 've, 'll could begin has a class of its own.
LETTER, NUMBER, OTHER, BLANK, WHITE, SHORT, LONG = range(7)
# What the split knows after a code point: the kind of run it is in, or the letters left of a contraction.
IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, AFTER_WHITE, ONE_LEFT, TWO_LEFT, DONE = range(8)
STATES = 8


def step(state: int, kind: int) -> int:
    """The state after a code point of class `kind`."""
    if state in (ONE_LEFT, TWO_LEFT):
        return DONE if state == ONE_LEFT else ONE_LEFT
    if kind in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return (IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, AFTER_WHITE)[kind]


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = WHITE
    table[0x20] = BLANK
    return table


@lru_cache(1)
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions from state to state that texts can cause, and how they compose.

    Returns the functions (one row of states each), the table of `first, then second`, and the
    function of each class followed by the constant functions of all states.
    """
    base = [tuple(step(s, k) for s in range(STATES)) for k in range(7)] + [(s,) * STATES for s in range(STATES)]
    known = dict.fromkeys(base)
    grown = True
    while grown:
        grown = False
        for f, g in product(list(known), repeat=2):
            if (h := tuple(g[s] for s in f)) not in known:
                known[h], grown = None, True
    number = {f: i for i, f in enumerate(known)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    return np.array(list(known), np.uint8), compose, np.array([number[f] for f in base], np.uint16)


def piece_starts(points: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each code point; `heads` are the first code points of the texts.

    The pieces are those of the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    The state at every point is the composition of all transition functions before it. Composing
    is associative, so spans of doubling length are composed at once, until no function depends on
    its start any more.
    """
    if not len(points):
        return np.zeros(0, bool)
    kind = code_point_classes()[points]
    first = np.zeros(len(points) + 2, bool)
    first[heads] = True
    for at in np.flatnonzero(points == ord("'")):
        rest = "".join(map(chr, points[at + 1:at + 3][:int(np.argmax(np.append(first[at + 1:at + 3], True)))]))
        kind[at] = SHORT if rest[:1] in tuple("stmd") else LONG if rest in ("re", "ve", "ll") else OTHER
    functions, compose, named = transitions()
    constant = (functions == functions[:, :1]).all(1)
    scan = named[kind]
    scan[heads] = named[7 + np.array([step(DONE, k) for k in range(7)])[kind[heads]]]
    span = 1
    while not constant[scan].all():
        scan[span:] = compose[scan[:-span], scan[span:]]
        span *= 2
    state = functions[scan, 0]
    before = np.concatenate([[DONE], state[:-1]])
    before[heads] = DONE
    white = (kind == BLANK) | (kind == WHITE)
    last = np.append(~white[1:], False) & ~first[1:len(points) + 1]
    blank = before == AFTER_BLANK
    start = np.where(white, ~(blank | (before == AFTER_WHITE)) | last, (before != state) & ~blank)
    start |= np.isin(state, (ONE_LEFT, TWO_LEFT)) & ~np.isin(before, (ONE_LEFT, TWO_LEFT))
    return (start & ~np.isin(before, (ONE_LEFT, TWO_LEFT))) | (before == DONE)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: of all neighbouring parts, the pair of lowest rank is joined first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(queue)

    def offer(i: int) -> None:
        if end[i] < n and (pair := piece[i:end[end[i]]]) in ranks:
            heappush(queue, (ranks[pair], i, i + len(pair)))

    while queue:
        _, i, stop = heappop(queue)
        middle = end[i]
        if not 0 < middle < n or end[middle] != stop:
            continue
        end[i], end[middle], before[stop] = stop, 0, i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [ranks[piece[i:e]] for i, e in enumerate(end) if e]


def _merging(ranks: tuple[tuple[bytes, int], ...]) -> PieceCache:
    table = dict(ranks)
    return PieceCache(lambda pieces: [merge(piece, table) for piece in pieces])


def read_ranks(path: str) -> tuple[tuple[bytes, int], ...]:
    """The byte strings of a rank file with their ids."""
    with open(path, "rb") as lines:
        return tuple((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines))


def encoded(documents: DataFrame, ranks: tuple[tuple[bytes, int], ...]) -> DataFrame:
    """Every text's n_tokens, ids and offsets (where each token's bytes begin, and the end).

    ids and offsets are little-endian unsigned 32-bit numbers. A null text counts as empty and has
    no tokens. There are no special tokens: their names in a text are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _merging(shared.value)
        lengths = np.zeros(max(rank for _, rank in shared.value) + 1, np.int64)
        for token, rank in shared.value:
            lengths[rank] = len(token)
        for batch in slices(batches, limit=1 << 19):
            data, offsets = utf8(batch.column("text"))
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            leads = np.flatnonzero((data & 0xC0) != 0x80)
            heads = np.searchsorted(leads, np.unique(offsets[:-1][np.diff(offsets) > 0]))
            start = leads[piece_starts(points, heads)]
            end = np.append(start[1:], len(data)) if len(start) else start
            ids, counts = cache.tokens(data, start, end, span_hashes(data, start, end))
            tokens = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, offsets)]
            begins = np.concatenate([[0], np.cumsum(lengths[ids])])
            row = np.repeat(np.arange(len(batch)), np.diff(tokens) + 1)
            inner = gather(begins, tokens[:-1], np.diff(tokens) + 1) - offsets[row]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(tokens)), blobs(ids, tokens), blobs(inner, tokens + np.arange(len(tokens)))],
                ["doc_id", "n_tokens", "ids", "offsets"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, offsets binary")


def blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with each row's part of `values` as unsigned 32-bit numbers."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(values.astype("<u4"))])


def decoded(tokens: DataFrame, ranks: tuple[tuple[bytes, int], ...]) -> DataFrame:
    """Replaces offsets by `decoded`, the bytes that the ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = dict((rank, token) for token, rank in shared.value)
        names = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        start = np.cumsum([0, *map(len, names)])
        flat = np.frombuffer(b"".join(names), np.uint8)
        for batch in slices(batches, "ids", 1 << 19):
            texts = [gather(flat, start[np.frombuffer(ids, "<u4")], np.diff(np.frombuffer(offsets, "<u4").astype(np.int64))).tobytes()
                     for ids, offsets in zip(batch.column("ids").to_pylist(), batch.column("offsets").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    return tokens.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Checksums of every text's ids and of the bytes decoded from them."""
    ranks = read_ranks(ranks_path)
    return decoded(encoded(documents, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
