"""Mixing, archives, neighbours and the whole pipeline."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshift.llm import mixing, neighbours, warc


def test_poisson_steps(spark):
    for mean in (0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(mean))).first()[0]
        assert sum(1 - s for s in steps) == pytest.approx(mean, rel=1e-6)
        assert steps[1] == pytest.approx(math.exp(-mean) * (1 + mean))


def test_sources_reach_their_weights(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 12 > 0, F.when(F.col("id") % 12 > 2, "big").otherwise("small")).alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    found = mixing.mixed(docs, weights)
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(3000, rel=0.1) and counts["small"] == pytest.approx(6000, rel=0.1) and counts[None] == pytest.approx(3000, rel=0.1)
    assert found.columns == docs.columns and found.where("copy > 1").count() > 0
    assert found.count() == mixing.mixed(docs.repartition(7), weights).count()
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, workdir):
    long = "é" * 700
    rows = [(1, "http://a/ x\r\nWARC-Type: é", long), (2, None, long), (5, "http://b/", long), (5, "http://b/", long), (3, "u", "short"), (4, "u", "short"), (6, "v", None), (None, "w", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    index = warc.write_archives(pages.repartition(3), workdir, "2026-05-01T00:00:00Z")
    found = warc.read_archives(index).collect()
    payload = {i: (h or "").encode() for i, _, h in rows}
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, "revisit", 5), (1, "revisit", 5), (2, "revisit", 5), (3, "response", None), (4, "response", None), (5, "response", None), (5, "response", None), (6, "response", None)
    ]
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(payload[r.page_id]), hashlib.sha1(payload[r.page_id]).hexdigest())
        assert r.record_type == "revisit" or bytes(r.payload) == payload[r.page_id]
    assert [r.page_id for r in warc.read_archives(index.where("page_id = 3")).collect()] == [3]
    assert warc.read_archives(index.limit(0)).count() == 0


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    points[100:160] = 15 * points[100] / np.linalg.norm(points[100])  # long, equal vectors: ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), block_rows=1000).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(points[r.query_id] @ points[r.vec_id])
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, ids in got.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20].tolist()))
    assert hits / (20 * len(got)) >= 0.9
    assert got[120] == [i for i in range(100, 121) if i != 120]
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.9, 0.1])], vectors.schema)
    assert [(r.rank, r.vec_id) for r in neighbours.nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert neighbours.nearest(few.limit(0), few).count() == 0


def test_pipeline_stages(spark, tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "no id here, but text", "en", None, None), (None, "no id here, but text", "en", None, None)], docs.schema)
    for start in (docs.union(odd).union(docs.limit(20)).withColumn("score", F.lit(1)), docs.limit(0)):
        kept, columns = start, start.columns
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            kept = corpus_pipeline.written(stage(spark, kept, tables), f"test-{number}")
            if number < 4:
                assert kept.columns == columns
            if number == 2:
                ids = kept.where("doc_id is not null").select("doc_id")
                assert ids.count() == ids.distinct().count()
                assert kept.where("doc_id is null").count() <= 1
        assert (kept.count() > 100) == (start.count() > 0)
    assert kept.columns[-3:] == ["pieces", "n_pieces", "decoded"]
