"""Quality scores from document statistics.

A dozen statistics describe each text: how long it is, what it is made of and
how much it repeats itself.  Random Fourier features of them approximate a
Gaussian kernel, a ridge regression on those features predicts the label, and
an isotonic fit turns predictions into probabilities.  Every task sums its own
normal equations, so training reads all labelled rows and the driver only sees
one small matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshift.llm.batches import distinct_pieces, text_slices
from snapshift.llm.tables import written

#: Classes of bytes whose share of the text is a statistic.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#*$%&|<>", b".,;:", b"\"'()[]{}/\\@_=+-~^`", bytes(range(128, 256))]
_MEMBER = np.zeros((256, len(CLASSES)))
for _i, _class in enumerate(CLASSES):
    _MEMBER[list(_class), _i] = 1
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

STATISTICS = len(CLASSES) + 5


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Statistics (texts x STATISTICS) of the texts between ``bounds``; an empty text has zeros."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    row = np.repeat(np.arange(n), sizes)
    shares = np.bincount(row * 256 + data, minlength=n * 256).reshape(n, 256) @ _MEMBER / np.maximum(sizes, 1)[:, None]
    first = np.zeros(len(data) + 1, bool)
    first[bounds[:-1]] = True
    first, space = first[:-1], _SPACE[data]
    after_space = np.append(True, space)[:-1]
    opens = ~space & (first | after_space)
    words = np.flatnonzero(opens)
    cuts = np.flatnonzero(opens | space & ~after_space | first)  # words and the white space between them
    _, codes = distinct_pieces(data, cuts)
    codes = codes[np.searchsorted(cuts, words)].astype(np.int64)
    n_words, distinct = np.bincount(row[words], minlength=n), _distinct(row[words], codes, n)
    again = (codes[1:] == codes[:-1]) & (row[words[1:]] == row[words[:-1]]) if len(words) else np.zeros(0, bool)
    again = np.bincount(row[words[1:]][again], minlength=n)
    lines = np.flatnonzero(first | np.append(False, data == 10)[:-1])
    _, line_codes = distinct_pieces(data, lines)
    n_lines = np.bincount(row[lines], minlength=n)
    repeated_lines = 1 - _distinct(row[lines], line_codes.astype(np.int64), n) / np.maximum(n_lines, 1)
    per_word = np.maximum(n_words, 1)
    more = [np.log1p(n_words), sizes / per_word, distinct / per_word, again / per_word, np.where(n_lines, repeated_lines, 0)]
    return np.column_stack([shares, *more])


def _distinct(row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Number of different codes in each of ``n`` rows."""
    width = int(code.max()) + 1 if len(code) else 1
    pairs = np.sort(row * width + code)
    return np.bincount(pairs[np.append(True, np.diff(pairs) > 0)[: len(pairs)]] // width, minlength=n)


def statistics_of(texts: pa.Array) -> np.ndarray:
    """Statistics of all texts, worked out a few megabytes at a time."""
    return np.concatenate([np.zeros((0, STATISTICS)), *(text_statistics(*s) for s in text_slices(texts, 2 << 20))])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text; null counts as empty."""
    flat = statistics_of(texts).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * STATISTICS, pa.int32()), flat)


def _matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


@dataclass
class QualityModel:
    """Scales, random projection, ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.scale, -6, 6)
        return np.column_stack([np.ones(len(scaled)), np.cos(scaled @ self.projection + self.phase)])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.curve)


def increasing(position: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve closest to the weighted means (pool adjacent violators)."""
    pools: list[list[float]] = []  # value, weight, number of positions
    for m, w in zip(mean, weight, strict=True):
        pools.append([m, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return position, np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit_quality_model(examples: DataFrame, features: int = 128, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Learn from all rows of ``examples``: ``statistics`` and a 0/1 ``label``.

    A fifth of the rows, chosen by hash of the statistics, is kept from the
    regression and calibrates its predictions.  Rows with nulls are passed
    over.  Without any example every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    examples = examples.select("statistics", F.col("label").cast("double").alias("label")).dropna()
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    total, *moments = examples.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    centre, scale = np.array(moments, float).reshape(2, -1) if total else np.zeros((2, STATISTICS))
    model = QualityModel(
        centre, np.maximum(scale, 1e-6), rng.normal(size=(STATISTICS, features)) / np.sqrt(STATISTICS / 2),
        rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), (np.zeros(1), np.full(1, 0.5)),
    )
    if not total:
        return model
    side = features + 2  # the last row and column hold the labels

    def sums(batches):
        gram = np.zeros((side, side))
        for b in batches:
            x = np.column_stack([model.features(_matrix(b["statistics"])), b["label"].to_numpy()])
            gram += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(side * side), pa.int32()), "value": gram.ravel()})

    calibrates = F.pmod(F.xxhash64("statistics"), F.lit(5)) == 0
    cells = examples.where(~calibrates).mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(side * side)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    gram = gram.reshape(side, side)
    rows = max(gram[0, 0], 1.0)
    model.weights = np.linalg.solve(gram[:-1, :-1] / rows + ridge * np.eye(side - 1), gram[:-1, -1] / rows)

    @F.arrow_udf("double")
    def predicted(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(statistics)))

    held = examples.select("label", F.round(predicted("statistics"), 3).alias("at"), calibrates.alias("held")).where("held")
    curve = held.groupBy("at").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("at").toArrow()
    if curve.num_rows:
        model.curve = increasing(*(curve[c].to_numpy().astype(float) for c in ("at", "mean", "n")))
    else:
        model.curve = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_score(model: QualityModel, statistics: Column | str) -> Column:
    """Probability, from 0 to 1, that a text with these statistics is of good quality."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.score(_matrix(statistics)), 0, 1) if len(statistics) else np.zeros(0))

    return score.asNondeterministic()(statistics)


def text_quality(model: QualityModel, text: Column | str = "text") -> Column:
    """As ``quality_score``, straight from the text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.score(statistics_of(texts)), 0, 1))

    return score.asNondeterministic()(text)


#: Documents that score less are predicted to be of bad quality.
THRESHOLD = 0.3


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labelled ones.

    Documents whose id hashes to the remaining fifth are marked ``held_out``.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    described = written(docs.select("doc_id", held_out.alias("held_out"), document_statistics("text").alias("statistics")), "statistics")
    examples = described.where(~F.col("held_out")).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    model = fit_quality_model(examples)
    scored = described.select("doc_id", "held_out", quality_score(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
