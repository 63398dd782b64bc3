"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed byte trigrams of its lower-cased
letters, scaled to length one.  Every language keeps a few centroids, found by
clustering example vectors, so that distinct registers of a language each have
their own.  A text gets the language of the centroid with the largest cosine
and is rejected when even that centroid is further away than nearly all
examples of similar length are from centroids learnt without them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshift.llm.batches import text_slices

#: Number of trigram buckets; a power of two.
BUCKETS = 1 << 12
UNKNOWN = "und"

#: Share of the examples that may be further from every centroid than the
#: model accepts.  Above zero, because labelled examples hold junk, too.
#: Twice as many lose twice as many good texts and hardly reject more others.
OUTLIERS = 0.005

#: Folds every ASCII byte but lower-case letters into one separator.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 0
_FOLDED[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigram_counts(texts: pa.Array):
    """Yields trigram counts (texts x BUCKETS) for a few hundred texts at a time."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    for data, bounds in text_slices(padded, 4 << 20):
        for first in range(0, len(bounds) - 1, 512):
            at = bounds[first : first + 513]
            folded, at = _FOLDED[data[at[0] : at[-1]]], at - at[0]
            codes = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA6B) + folded[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
            rows = np.repeat(np.arange(len(at) - 1) * BUCKETS, np.diff(at))[:-2]
            across = np.concatenate([at[1:-1] - 1, at[1:-1] - 2])  # trigrams that reach into the next text
            counts = np.bincount(np.delete(rows + codes, across), minlength=(len(at) - 1) * BUCKETS)
            counts = counts.astype(np.int32).reshape(-1, BUCKETS)
            counts[:, 0] = 0  # runs of separators
            yield counts


@dataclass
class LanguageModel:
    """Centroids with their languages, trigram weights, and the least cosine accepted by length of text."""

    languages: list[str] = field(default_factory=list)
    owners: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    centroids: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.ones(BUCKETS, np.float32))
    floors: np.ndarray = field(default_factory=lambda: np.zeros(64))

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        vectors = np.log1p(counts, dtype=np.float32) * self.weights
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its language's number, the cosine, and whether that is too far away."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        cosine = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
        return self.owners[best], cosine, cosine < self.floors[bands(counts)]


def bands(counts: np.ndarray) -> np.ndarray:
    """Texts by length: the power of two of their trigrams."""
    return np.log2(1 + counts.sum(axis=1, dtype=np.int64)).astype(int)


def cluster(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors, by k-means on cosines.

    A group of less than a fifth of the average size gets none: a few
    mislabelled or mixed examples would make another language a known one.
    """
    centroids = vectors[rng.permutation(len(vectors))[:k]]
    for _ in range(12):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= len(vectors) / k / 5]


def learnt(counts: np.ndarray, names: np.ndarray, centroids: int, seed: int) -> LanguageModel:
    """The model of examples with their languages' names, which accepts any cosine."""
    model = LanguageModel(sorted(set(names.tolist())))
    seen = (counts > 0).sum(axis=0)
    model.weights = (np.log((1 + len(counts)) / (1 + seen)) + 0.1).astype(np.float32)
    rng, vectors = np.random.default_rng(seed), model.vectors(counts)
    own = [cluster(vectors[names == k], centroids, rng) for k in model.languages]
    model.centroids = np.concatenate(own).astype(np.float32)
    model.owners = np.repeat(np.arange(len(own)), [len(c) for c in own])
    return model


def least_cosines(counts: np.ndarray, names: np.ndarray, centroids: int, seed: int, parts: int = 4) -> np.ndarray:
    """The least cosine to accept by length of text: all but ``OUTLIERS`` of the examples of that length reach it.

    Each part of the examples is measured by a model of the other parts, once
    whole and once thinned out to a random length, so that short texts have
    examples even where all documents are long.  A length with too few examples
    to tell ``OUTLIERS`` takes the nearest others.  Examples whose language is
    in no other part tell nothing; without any other, every cosine is accepted.
    """
    rng = np.random.default_rng(seed)
    part = rng.permutation(len(counts)) % parts
    lengths, cosines = [], []
    for i in range(parts):
        known = np.isin(names, names[part != i])
        out = counts[(part == i) & known]
        if not len(out):
            continue
        model = learnt(counts[part != i], names[part != i], centroids, seed)
        share = np.maximum(out.sum(axis=1, keepdims=True, dtype=np.int64), 1) ** -rng.random((len(out), 1))
        for some in (out, rng.binomial(out, share)):
            some = some[some.any(axis=1)]
            lengths.append(bands(some))
            cosines.append(model.nearest(some)[1])
    if not lengths:
        return np.zeros(64)
    length, cosine = np.concatenate(lengths), np.concatenate(cosines)
    floors, enough = np.zeros(64), round(1 / OUTLIERS)
    for band in range(64 if len(length) else 0):
        away = np.abs(length - band)
        near = cosine[away <= np.sort(away)[:enough][-1]]
        floors[band] = np.quantile(near, OUTLIERS, method="weibull")  # expected for new texts, also from few examples
    return floors


def fit_language_model(
    examples: DataFrame, text: str = "text", lang: str = "lang", max_examples: int = 3000, centroids: int = 4, seed: int = 7
) -> LanguageModel:
    """Learn from a random sample of about ``max_examples`` rows, shared evenly by the languages.

    Rows without text or language are passed over.  Without any example the
    model knows no language.
    """
    examples = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    found = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not found:
        return LanguageModel()
    share = {k: min(1.0, max_examples / len(found) / n) for k, n in found.items()}
    sample = examples.sampleBy("lang", share, seed).select("lang", _profile("text").alias("profile")).toArrow()
    if not sample.num_rows:
        return LanguageModel()
    counts = np.stack([np.frombuffer(p, np.int32) for p in sample["profile"].to_pylist()])
    names = np.array(sample["lang"].to_pylist())
    model = learnt(counts, names, centroids, seed)
    model.floors = least_cosines(counts, names, centroids, seed)
    return model


@F.arrow_udf(T.BinaryType())
def _profile(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for counts in trigram_counts(texts) for row in counts], pa.binary())


def detected_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct (lang, score, rejected) for a text column.

    ``lang`` is the nearest language and ``score`` the cosine.  Null, empty
    and letterless texts are ``und`` with score 0 and rejected.  A model that
    knows no language says ``und`` to every text and rejects only those.
    """
    names = pa.array([*model.languages, UNKNOWN])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def detect(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        lang, score, far = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if model.languages and len(texts):
            lang, score, far = map(np.concatenate, zip(*(model.nearest(c) for c in trigram_counts(texts))))
        lang, score = np.where(letters, lang, len(names) - 1), np.where(letters, score, 0.0)
        return pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(score), pa.array(far | ~letters)], ["lang", "score", "rejected"])

    # Marked so that Spark runs it once where both a filter and a column need it.
    return detect.asNondeterministic()(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    Documents whose id hashes to the remaining quarter are marked
    ``held_out``, so that accuracy can be measured on texts the model never saw.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detected_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"), F.col("found.rejected"))
