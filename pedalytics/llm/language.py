"""Language identification: first the family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed
from pedalytics.llm.words import slices, utf8

#: Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "pt", "it", "ro", "ca", "gl"],
    "slavic": ["pl", "cs", "sk", "ru", "uk", "bg", "sr", "hr", "sl"],
}
UNKNOWN = "und"
#: Hashed counts of byte triples that describe a text.
FEATURES = 2048
#: Texts per language that the classifiers learn from, chosen by a hash of their ids.
SAMPLE = 400

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def described(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector of byte triples for each text, and whether it has a letter.

    Triples are taken over the lower-cased bytes, with everything in ASCII that is no letter as a blank.
    """
    data, offsets = utf8(batch.column("text"))
    folded = _FOLD[data]
    triples = (folded[:-2] << np.uint32(16) | folded[1:-1] << np.uint32(8) | folded[2:]) if len(data) > 2 else folded[:0]
    bucket = (triples * np.uint32(2654435761)) >> np.uint32(21)
    vectors = np.zeros((len(batch), FEATURES), np.float32)
    ascii_letter = np.concatenate([[0], np.cumsum((folded > 96) & (folded < 123))])
    letters = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if not letters[row]:
            letters[row] = any(map(str.isalpha, data[start:end].tobytes().decode()))
        vectors[row] = np.sqrt(np.bincount(bucket[start:max(end - 2, start)], minlength=FEATURES))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), letters


def separators(sample: DataFrame, column: str, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of one linear support vector machine per class against the others."""
    weights, intercepts = np.zeros((len(classes), FEATURES)), np.zeros(len(classes))
    for i, name in enumerate(classes[:1] if len(classes) == 2 else classes if len(classes) > 2 else []):
        model = LinearSVC(regParam=1e-4, maxIter=15).fit(sample.withColumn("label", (F.col(column) == name).cast("double")))
        weights[i], intercepts[i] = model.coefficients.toArray(), model.intercept
    if len(classes) == 2:
        weights[1], intercepts[1] = -weights[0], -intercepts[0]
    return weights, intercepts


def pair_separators(sample: DataFrame, column: str, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of one linear support vector machine per pair of classes, positive for the first."""
    models = [LinearSVC(regParam=1e-4, maxIter=15).fit(sample.where(F.col(column).isin(a, b)).withColumn("label", (F.col(column) == a).cast("double")))
              for a, b in combinations(classes, 2)]
    return np.array([model.coefficients.toArray() for model in models]).reshape(-1, FEATURES), np.array([model.intercept for model in models])


def predicted(documents: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text, learned from `training` (doc_id, text, lang).

    Only the text decides. A text that is null or has no letter is UNKNOWN with score 0, as are all
    texts if no training row has a language. The score is the product of the logistic values of
    the family's and the language's margins.
    """
    known = training.where("lang is not null").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, SAMPLE / n))]) if sizes else None
    families: dict[str, list[str]] = {}
    for name in sorted(sizes):
        families.setdefault(family_of(name), []).append(name)
    levels = []
    if sizes:
        draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                vectors, _ = described(batch)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), FEATURES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column("lang"), flat], ["lang", "vector"])

        sample = known.where(draw < share[F.col("lang")]).mapInArrow(describe, "lang string, vector array<float>")
        family = F.create_map(*[F.lit(x) for name in sizes for x in (name, family_of(name))])[F.col("lang")]
        sample = checkpointed(sample.withColumn("family", family)).coalesce(2).select("lang", "family", array_to_vector("vector").alias("features"))
        levels = [separators(sample, "family", list(families))]
        levels += [pair_separators(sample.where(F.col("family") == name), "lang", members) for name, members in families.items()]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors, letters = described(batch)
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if levels:
                family, sure = best(vectors, levels[0])
                for i, members in enumerate(families.values()):
                    rows = np.flatnonzero(letters & (family == i))
                    language, own = elected(vectors[rows], levels[1 + i], len(members))
                    names[rows], scores[rows] = np.array(members, object)[language], sure[rows] * own
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def best(vectors: np.ndarray, level: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The class with the largest margin and its logistic value; a lone class is certain."""
    margins = vectors @ level[0].T + level[1]
    chosen = margins.argmax(1)
    sure = 1 / (1 + np.exp(-2 * margins[np.arange(len(chosen)), chosen]))
    return chosen, sure if margins.shape[1] > 1 else np.ones(len(chosen))


def elected(vectors: np.ndarray, level: tuple[np.ndarray, np.ndarray], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most of its pairs, ties by summed margins, and the logistic value of its mean margin."""
    margins = vectors @ level[0].T + level[1]
    votes, sums = np.zeros((len(vectors), classes)), np.zeros((len(vectors), classes))
    for margin, (a, b) in zip(margins.T, combinations(range(classes), 2), strict=True):
        votes[:, a] += margin >= 0
        votes[:, b] += margin < 0
        sums[:, a] += margin
        sums[:, b] -= margin
    chosen = np.where(votes == votes.max(1, keepdims=True), sums, -np.inf).argmax(1)
    sure = 1 / (1 + np.exp(-2 * sums[np.arange(len(chosen)), chosen] / max(classes - 1, 1)))
    return chosen, sure if classes > 1 else np.ones(len(chosen))


def fold(parts: int) -> Column:
    """The checksum of the id as text, modulo `parts`; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def document_languages(documents: DataFrame) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = fold(4) == 2
    return predicted(documents, documents.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
