"""Filter interactions against a plain run of every order over the rows themselves."""

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from snapshift.llm import interactions


def plain_failures(docs) -> list[set[str]]:
    firsts = {}
    for doc_id, text, _ in docs:
        firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id > firsts[text],
        }
        out.append({f for f, failed in fails.items() if failed})
    return out


def plain_audit(docs, labels) -> dict:
    failures = plain_failures(docs)
    out, shapley = {}, {}
    for part in {lang or "" for _, _, lang in docs}:
        mine = [(d[0], fails) for d, fails in zip(docs, failures) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = sum(f in fails for _, fails in mine)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(fails == {f} for _, fails in mine), *lost]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in out.items()}


def audit(spark, docs, labels) -> dict:
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("clash"))
    labels = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = interactions.filter_interactions(interactions.failed_filters(docs, labels), "ABCDE")
    rows = found.collect()
    assert len({tuple(r[:3]) for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_equals_a_run_of_every_order(spark):
    """Texts made up for the test: copies across parts, odd white space, capitals, symbols, null and empty texts."""
    rng = np.random.default_rng(3)
    docs = [(1, None, "en"), (2, "", None), (3, "é\x0bÉ\x0cA B C", "en"), (4, "W " * 30_000, "de")]
    for i in range(5, 150):
        words = [f"w{n}" for n in rng.integers(0, rng.choice([60, 5000]), rng.choice([20, 99, 100, 300]))]
        text = " ".join(words) + rng.choice(["", " #", " |"], p=[0.7, 0.2, 0.1])
        docs.append((i, text.upper() if rng.random() < 0.2 else text, [None, "en", "de"][rng.integers(3)]))
    docs += [(1000 - i, docs[i % 7 + 3][1], ["en", "fr"][i % 2]) for i in range(60)]
    labels = {int(i): (int(rng.integers(2)), int(rng.integers(2))) for i, _, _ in docs if i % 3}
    assert audit(spark, docs, labels) == plain_audit(docs, labels)


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, "b", "x")]
    found = audit(spark, rows, {})
    assert found["x", "EABCD", 1][:2] == (2, 3)  # one row of each text passes


def test_no_documents(spark):
    assert audit(spark, [], {}) == {}
