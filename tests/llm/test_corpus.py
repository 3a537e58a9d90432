"""The corpus operators on small made-up documents, against plain Python where that can say what is right."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import (
    byte_bpe,
    language,
    language_model,
    line_duplicates,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    top_products,
    trusted_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, label string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up():
    """Invented texts: near copies, repeated lines, nulls, blanks, a repeated row and columns with clashing names."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdeéñ'1.") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(40):
        words = draw.choices(vocabulary, k=draw.randint(1, 120))
        texts.append("".join(w + draw.choice(["  ", " ", " ", " ", " ", "\n"]) for w in words))
    for text in texts[:15]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper())
    texts += [None, "", " \n\t", "one", "it's we'll 'RE  <|endoftext|>", "loop " * 9000, texts[3], texts[3]]
    rows = [(i, text, ["en", "fr", None][i % 3], f"host{i % 4}" if i % 7 else None, None, "x", "y") for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect() if row["doc_id"] is not None}


def folded(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORDS.findall(text or "")]


def similar(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b)


def test_near_duplicates_equal_all_pairs(documents):
    sets = {}
    for doc_id, text, *_ in made_up():
        words = folded(text)
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a, b in itertools.combinations(group, 2):
            if sets[a] and sets[b] and similar(sets[a], sets[b], 80):
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicates(documents, 80))
    assert {i: row["component_id"] for i, row in found.items()} == group
    assert all(row["n_shingles"] == len(sets[i]) and row["kept"] == (group[i] == i) for i, row in found.items())


def test_repeated_lines_equal_all_pairs(documents):
    lines = sorted({(i, n, frozenset(folded(line))) for i, text, *_ in made_up() if i is not None
                    for n, line in enumerate((text or "").split("\n")) if folded(line)}, key=lambda x: x[:2])
    expected = {later[:2] for k, later in enumerate(lines) if any(similar(later[2], earlier[2], 80) for earlier in lines[:k])}
    found = line_duplicates.repeated_lines(documents).select("doc_id", F.explode("removed")).collect()
    assert {tuple(row) for row in found} == expected


def test_copies_of_short_lines_are_removed(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\nred green blue grey"), (2, "all rights reserved.\nla la la la la la"),
                                  (3, "la la\nred green blue\nred green blue grey pink\n\n")], "doc_id long, text string")
    found = by_id(line_duplicates.document_lines(docs))
    assert [found[i]["text"] for i in (1, 2, 3)] == ["All rights reserved.\nred green blue grey", "la la la la la la", "red green blue\n\n"]


def test_rule_measures_equal_a_count_by_hand(documents):
    found = by_id(quality_rules.document_quality(documents))
    for doc_id, text, *_ in made_up()[:-1]:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_byte_level_ids_equal_the_tokenizer_and_decode(documents):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={})
    found = by_id(byte_bpe.decoded(byte_bpe.encoded(documents, ranks), ranks))
    for doc_id, text, *_ in made_up()[:-1]:
        assert np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == own.encode_ordinary(text or "")
        assert bytes(found[doc_id]["decoded"]).decode() == (text or "")


def test_packing_holds_every_token_once_within_all_limits(documents):
    pieces = packing.token_pieces(documents, tokenizer("word_bpe_49k.json"), length=512).drop("ids")
    rows = packing.packed(pieces, tokens=512, documents=5, attention=200_000).toPandas()
    assert len(rows) == pieces.count()
    for _, sequence in rows.groupby("sequence_id"):
        assert len(sequence) == 1 or (len(sequence) <= 5 and (sequence["length"] ** 2).sum() <= 200_000)
        assert sequence["length"].sum() <= 512
        assert sorted(sequence["offset"]) == np.cumsum([0, *sequence.sort_values("offset")["length"]])[:-1].tolist()


def test_a_worker_encodes_a_word_once(monkeypatch):
    path, encoded = tokenizer("word_bpe_49k.json"), []
    packing._word_ids.cache_clear()
    monkeypatch.setattr(packing._word_ids(path), "encode", lambda words: [encoded.append(x) or [len(x), 7] for x in words])
    text = np.frombuffer("".join(f"{i:06d}" for i in range(250_000)).encode(), np.uint8)  # made-up words of six digits
    start = np.arange(0, len(text), 6)
    for _ in range(3):  # as tasks do, one after the other
        ids, counts = packing._word_ids(path).tokens(text, start, start + 6, start.astype(np.uint64)[::-1])
        assert (ids.reshape(-1, 2) == [6, 7]).all() and (counts == 2).all()
    assert len(encoded) == len(start)
    packing._word_ids.cache_clear()


def test_top_products_equal_all_products(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in draw.normal(size=6)] for _ in range(90)]
    vectors[30:60] = [vectors[30]] * 30
    rows = [*enumerate(vectors), (90, None), (91, [float("nan")] * 6), (92, [None] * 6)]
    found = top_products.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=7).collect()
    whole = np.floor(np.array(vectors) * 64).astype(int)
    for query in range(0, 90, 20):
        expected = sorted((-int(whole[i] @ whole[query]), i) for i in range(90) if i != query)[:7]
        assert sorted((row["rank"], row["vec_id"], row["score"]) for row in found if row["query_id"] == query) == [
            (rank, i, -score) for rank, (score, i) in enumerate(expected, 1)]


def test_products_of_large_components_are_exact(spark):
    rows = [(0, [300_000.0, 1.0]), (1, [400_000.0, 1.0]), (2, [-3e5, 0.0]), (3, [2e7, 0.5])]
    found = top_products.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(row["vec_id"], row["score"]) for row in found] == [
        (3, 64 * 64 * 6 * 10**12 + 64 * 32), (1, 64 * 64 * 12 * 10**10 + 4096), (2, -64 * 64 * 9 * 10**10)]


def test_hosts_with_few_documents_are_not_judged_by_them(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    texts = [(f"single{i}", bad if i % 10 == 0 else good) for i in range(200)] + [("small", bad), ("small", bad), ("small", good)]

    def kept(rows):
        docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
        return {row["doc_id"] for row in quality_rules.document_quality(docs).where("kept").collect()}

    assert 202 in kept(texts)
    junk = [("junk", bad)] * 95 + [("junk", good)] * 5 + [("fine", good)] * 300  # a host that mostly fails takes its good documents along
    rows = texts[:200] + junk
    assert kept(rows) == {i for i, (source, text) in enumerate(rows) if text == good and source != "junk"}


def test_long_words_that_differ_have_different_ids(spark):
    # made up: two words of 1,024 letters that polynomial hashes cannot tell apart
    odd = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    docs = spark.createDataFrame([(0, odd), (1, odd.translate({97: "b", 98: "a"}))], "doc_id long, text string").coalesce(1)
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    found = by_id(byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks))
    assert [bytes(found[i]["decoded"]).decode() for i in (0, 1)] == [row["text"] for row in docs.collect()]


def test_shards_are_even_and_slots_gapless(documents):
    rows = sharding.document_shards(documents.where("length(text) < 2000"), shards=4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])


def test_languages_of_held_out_texts(spark):
    letters = {"en": "thewandor", "de": "schüßungei", "fr": "éàçeauxoi", "es": "ñóciónque"}
    draw = random.Random(9)
    rows = [(i, " ".join("".join(draw.choices(letters[name], k=5)) for _ in range(30)), name)
            for i, name in enumerate(draw.choices(list(letters), k=200))]
    found = by_id(language.document_languages(spark.createDataFrame([*rows, (200, "12 !", "en"), (201, None, None)], "doc_id long, text string, lang string")))
    held_out = [(found[i]["lang_pred"], name) for i, _, name in rows if found[i]["held_out"]]
    assert held_out and sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert found[200]["lang_pred"] == found[201]["lang_pred"] == "und"


def test_close_languages_are_told_apart_by_votes_of_pairs(spark):
    level = np.eye(3, language.FEATURES), np.zeros(3)  # made-up machines for the pairs 0-1, 0-2 and 1-2
    vectors = np.zeros((2, language.FEATURES))
    vectors[:, :3] = [[0.1, 0.1, 5], [1, -2, 3]]  # 0 wins both pairs by little; each wins one
    assert language.elected(vectors, level, 3)[0].tolist() == [0, 1]
    letters = {"es": "abcdef", "it": "efghij", "pt": "ijklab"}
    rows = [(i, " ".join("".join(random.Random(i * 50 + k).choices(letters[name], k=5)) for k in range(30)), name)
            for i, name in enumerate(list(letters) * 40)]
    found = by_id(language.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert sum(found[i]["lang_pred"] == name for i, _, name in rows) >= 114


def test_word_scores_equal_exact_counts(documents):
    found = by_id(language_model.scored(documents, documents))
    texts = [[*folded(text), None] for _, text, *_ in made_up()]
    counts = Counter(word for words in texts for word in words)
    below = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for (doc_id, *_), words in zip(made_up()[:-1], texts[:-1], strict=True):
        row = found[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (len(words), len(words))
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[word] + 0.5) / below) for word in words))
        assert row["score"] < 0


def test_word_scores_do_not_depend_on_where_the_filter_is(spark, documents, monkeypatch):
    monkeypatch.setattr(language_model, "COUNTED_BYTES", 20_000)
    training = documents.where("doc_id % 3 > 0")
    expected = by_id(language_model.scored(documents, training))
    monkeypatch.setattr(language_model, "FILTER_BYTES", 1024)
    found = by_id(language_model.scored(documents, training))
    assert found.keys() == expected.keys()
    for doc_id, row in found.items():
        assert tuple(row) == pytest.approx(tuple(expected[doc_id]))


def test_unlike_text_is_rejected(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(["river", "stone", "bridge", "under", "light"], k=60)), "en") for i in range(80)]
    bad = [(100 + i, "".join(draw.choices("#$%&*|<>XYZ", k=200)), "en") for i in range(5)]
    docs = spark.createDataFrame([*rows, *bad, (200, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    found = by_id(trusted_text.document_perplexities(docs, labels))
    assert all(found[i]["kept"] == (i < 100 or i == 200) for i in found)


def invented_texts(letters, count, seed):
    """Made up for the test: texts of random words from the letters."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=4)) for _ in range(60)) for _ in range(count)]


def verdicts(spark, texts, trusted):
    """(kept, perplexity, limit) of each (lang, text); the first `trusted` of them are trusted."""
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(texts)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(trusted)], "doc_id long, quality int, toxic int")
    found = by_id(trusted_text.document_perplexities(docs, labels))
    return [(found[i]["kept"], found[i]["perplexity"], found[i]["limit"]) for i in range(len(texts))]


def test_a_rare_language_has_its_own_limit(spark):
    texts = [("aa", text) for text in invented_texts("abcdefgh", 400, 1)] + [("bb", text) for text in invented_texts("stuvwxyz", 6, 2)]
    found = verdicts(spark, texts, len(texts))
    assert sum(kept for kept, _, _ in found[400:]) >= 5
    assert found[0][2] != found[400][2]


def test_no_limit_lies_above_all_trusted_texts(spark):
    found = verdicts(spark, [("aa", text) for text in invented_texts("abcdefgh", 300, 1)], 300)
    assert found[0][2] <= max(perplexity for _, perplexity, _ in found)


def test_text_with_only_known_triples_is_rejected(spark):
    rng = random.Random(1)
    usual, odd = ([" ".join(rng.choices(words, k=60)) for _ in range(n)] for words, n in ((["xaby", "zabw"], 200), (["xabw", "zaby"], 5)))
    found = verdicts(spark, [("aa", text) for text in usual + odd], 200)
    assert not any(kept for kept, _, _ in found[200:])


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [sharding.document_shards(none), language.document_languages(none), near_duplicates.near_duplicates(none),
               trusted_text.document_perplexities(none, labels), byte_bpe.round_trip(none, tokenizer("byte_bpe_50k.tiktoken")),
               quality_rules.document_quality(none), packing.packed_documents(none, tokenizer("word_bpe_49k.json")),
               line_duplicates.document_lines(none), language_model.document_scores(none),
               top_products.nearest_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>"))]
    assert [df.count() for df in results] == [0] * len(results)
