"""Copies per document against a plain inversion of the Poisson distribution."""

import math
import time

from pyspark.sql import functions as F

from snapshift.llm import mixing


def plain_poisson(mean: float, point: float) -> int:
    k, term = 0, math.exp(-mean)
    total = term
    while total <= point and k < mean + 9 * math.sqrt(mean) + 30:
        k += 1
        term *= mean / k
        total += term
    return k


def test_copies_equal_a_plain_inversion(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.when(F.col("id") < 1, "rare").when(F.col("id") < 100, "some").otherwise("many").alias("source"))
    points = {r.doc_id: (r.source, r[2:]) for r in docs.select("doc_id", "source", mixing.uniform(0, "doc_id", "text"), *[mixing.uniform(0, "doc_id", "text", F.lit(p)) for p in (1, 2, 3)]).collect()}
    got = {r.doc_id: r.n for r in mixing.mixed(docs).groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    for doc_id, (source, drawn) in points.items():
        mean = 400 / 3 / {"rare": 1, "some": 99, "many": 300}[source]
        parts = max(1, math.ceil(mean / mixing.MOST_MEAN))
        assert got.get(doc_id, 0) == sum(plain_poisson(mean / parts, p) for p in (drawn[:1] if parts == 1 else drawn[1 : parts + 1]))


def test_a_single_document_of_a_source(spark):
    """Its mean is half a million; the copies come within seconds, about as many as the rest has rows."""
    docs = spark.range(1_000_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") == 7, "rare").otherwise("many").alias("source"))
    began = time.monotonic()
    counts = dict(mixing.mixed(docs).groupBy("source").count().collect())
    assert abs(counts["rare"] - 500_000) < 5_000 and abs(counts["many"] - 500_000) < 5_000
    assert time.monotonic() - began < 60
