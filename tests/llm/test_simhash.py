"""SimHash fingerprints and their groups against brute force."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from snapshift.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: np.ndarray, most: int) -> np.ndarray:
    near = np.bitwise_count(prints[:, None] ^ prints) <= most
    root = np.arange(len(prints))
    while (new := np.where(near, root, len(root)).min(axis=1)).tolist() != root.tolist():
        root = new
    return root


def around(rng: np.random.Generator, centres: int, each: int, flips: int, width: int) -> np.ndarray:
    prints = np.repeat(rng.integers(0, 2**63, centres, dtype=np.uint64), each)
    for _ in range(flips):
        prints = prints ^ np.uint64(1) << rng.integers(0, width, len(prints)).astype(np.uint64)
    return np.unique(prints)


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "É É a\x0bb C d e f", "To be or not to be, that is the question " * 3])
def test_fingerprint(spark, text):
    found = spark.createDataFrame([(text,)], "text string").select(simhash.fingerprint()).first()[0]
    assert found % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("width", [12, 64])
@pytest.mark.parametrize("most", [0, 2, 4])
def test_hierarchy_finds_all_groups(width, most):
    prints = around(np.random.default_rng(width), 30, 40, 3, width)
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    links = simhash.close_links(prints, np.full(len(prints), len(prints)), most)
    assert simhash.smallest_reachable(len(prints), *links).tolist() == groups(prints, most).tolist()


@pytest.mark.parametrize("bucket_rows", [50_000, 20])
def test_links_join_exactly_the_close_prints(spark, bucket_rows):
    """Also when every bucket is larger than one task should take."""
    prints = around(np.random.default_rng(1), 12, 60, 4, 64)
    table = spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "print long")
    links = simhash.near_links(table, 4, bucket_rows)
    root = {r.node: r.root for r in simhash.connected(links).collect()}
    found = [root.get(p, p) for p in prints.view(np.int64).tolist()]
    want = groups(prints, 4)
    assert len(set(zip(found, want.tolist()))) == len(set(found)) == len(set(want.tolist()))


def test_groups_of_a_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in simhash.connected(links).collect()} == {(i, 0) for i in range(201)}
    assert simhash.connected(links.limit(0)).count() == 0


def test_documents_with_odd_rows(spark):
    rows = [(5, "same words in this text here"), (3, "Same  words in\nthis text here"), (9, None), (7, ""), (7, ""), (None, "lone text"), (1, "quite another set of words")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (3, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keeps_one_row_of_each_group_whatever_the_ids(spark):
    same, near, other, third = "same words in this text here", "Same  words in\nthis text here", "quite another set of words", "a third text that stands alone"
    rows = [(3, same), (5, near), (5, other), (5, other), (5, third), (None, near), (None, "one lone text without id"), (None, "One lone  text without id"), (None, "yet more words without any id")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = sorted((r.doc_id or 0, " ".join(r.text.lower().split())) for r in kept)
    assert found == [(0, "one lone text without id"), (0, "yet more words without any id"), (3, same), (5, third), (5, other)]
