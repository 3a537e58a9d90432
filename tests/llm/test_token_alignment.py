"""Alignment of two tokenizers against whole-text encoding and a plain search for shared cuts."""

import hashlib
import os
from collections import Counter

import numpy as np

from pedalytics.llm import token_alignment


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# made up for the test: odd spaces, marks, scripts and strings that look like special tokens
TEXTS = ["The tokens of two vocabularies  meet here.\n\n\tNot there, though: it's 1234567 x.", None, "", " ", "   ", "a", "é à ü  x  ñandú …",
         "<s> <|endoftext|> </s> <unk> <0x0A>", "under▁score", "日本語 のテキスト 🙂 ok", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa " * 30,
         "Unbelievably, antidisestablishmentarianism\x00 re-emerged \x1c in\x85 ﬁne Å form　 now ", "x" * 5000, "The tokens of two vocabularies  meet here."]


def by_hand(texts):
    """The same columns, from whole texts and plain loops."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    bytes_a, bytes_b = (read(tokenizer(name))[1] for read, name in (
        (token_alignment.byte_level_tokens, "byte_bpe_50k.json"), (token_alignment.piece_tokens, "piece_bpe_32k.model")))
    rows, holding = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(bytes_a[i]) for i in a]).tolist(), np.cumsum([len(bytes_b[i]) for i in b]).tolist()
        links = [(x, y) for x, end, start in zip(a, ends_a, [0, *ends_a], strict=False)
                 for y, other, begin in zip(b, ends_b, [0, *ends_b], strict=False) if start < other and begin < end]
        groups = []
        for cut in sorted(set(ends_a) & set(ends_b)):
            done = sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups)
            groups.append((a[done[0]:ends_a.index(cut) + 1], b[done[1]:ends_b.index(cut) + 1]))
        holding.update(set(links))
        rows.append((a, b, groups, links))
    best = {}
    for (x, _), n in holding.items():
        best[x] = max(best.get(x, 0), n)
    return [(len(a), len(b), len(groups), len(links), sum(holding[x] == best[x[0]] for x in links), sum(holding[x] for x in links),
             hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else "")
            for a, b, groups, links in rows]


def test_alignment_equals_a_count_by_hand(spark):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(TEXTS)], "doc_id long, text string, row string, a string")
    found = token_alignment.token_alignment(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    assert [tuple(row)[1:] for row in sorted(found)] == by_hand(TEXTS)


def test_counts_joined_by_a_shuffle_are_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "some words"), (1, "some words"), (1, "some more"), (1, "some more")], "doc_id long, text string")

    def run():
        return sorted(map(str, token_alignment.token_alignment(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()))

    expected = run()
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 1)
    assert run() == expected and len(expected) == 4
    assert token_alignment.token_alignment(docs.limit(0), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def test_shared_cuts_of_random_ends():
    draw = np.random.default_rng(3)
    for size in (1, 5, 80, 400):
        a, b = (np.append(np.unique(draw.integers(1, 600, size)), 600) for _ in range(2))
        assert a[token_alignment.shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
