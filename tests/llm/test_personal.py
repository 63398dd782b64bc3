"""Personal data: patterns against their plain form, the tagger on held-out examples.  All personal data here are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshift.llm import personal
from snapshift.llm.tagger import Tagger, symbols

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_their_plain_form():
    draw = random.Random(2)
    pieces = ["@", ".", "a", "b-c", "_", "%", " ", "-", "+1", "(555)", "12", "345", "300", "4111111111111111", "é", "@x.de", "1.2.3.4", "\n", ")"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        want = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if personal.sound(kind, m[0])]
        assert personal.pattern_spans(text) == want, text


@pytest.mark.parametrize("text, kinds", [("4111 1111 1111 1111", ["card"]), ("4111 1111 1111 1112", []), ("1.2.3.256", []), ("001.2.3.4", ["ip"]), ("+1 (743) 555-3824", ["phone"]), ("+1 23 45", [])])
def test_checks_of_each_kind(text, kinds):
    assert [s[0] for s in personal.pattern_spans(text)] == kinds


def test_patterns_take_long_runs_in_their_stride():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "999." * 75_000, "+1" * 150_000, "1 " * 150_000, "@a" * 150_000):
        assert personal.pattern_spans(text) == []


def test_gradients_of_the_tagger():
    """Each weight's gradient against the change of the loss."""
    rng = np.random.default_rng(1)
    ids, tags = rng.integers(1, 127, (12, 3)).astype(np.uint8), rng.integers(0, 3, (12, 3))
    tagger = Tagger(3, width=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    _, slopes = tagger.gradients(ids, tags)
    for name, w in tagger.weights.items():
        at = (int(ids[5, 1]), 2) if name.startswith("in") else tuple(0 for _ in w.shape)
        kept, loss = w[at], []
        for change in (0.01, -0.01):
            w[at] = kept + change
            loss.append(tagger.gradients(ids, tags)[0])
        w[at] = kept
        assert slopes[name][at] == pytest.approx((loss[0] - loss[1]) / 0.02, rel=0.02, abs=1e-4)


@pytest.fixture(scope="module")
def tagger(spark, tables):
    return personal.fit_tagger(spark.read.parquet(f"{tables}/documents.parquet"))


def test_finds_unseen_data_in_forms_the_patterns_miss(tagger):
    draw = random.Random(99)
    for kind in personal.KINDS:
        texts = [f"the other of {personal.made_up(kind, draw)} and the rest" for _ in range(300)]
        found = [any(s[0] == kind for s in spans) for spans in personal.tagged_spans(tagger, texts)]
        assert np.mean(found) > 0.5, kind
    texts = [f"the other of {personal.made_up(None, draw)} and the rest" for _ in range(300)]
    assert sum(map(bool, personal.tagged_spans(tagger, texts))) <= 6


def test_windows_join_to_the_tags_of_a_whole_text(tagger):
    """A text in many windows gets the tags that one window over all of it gives."""
    text = "the cat of 555-123-4567 sat on it, " * 40
    ids = symbols(text)
    signs = np.ones(len(ids), bool)
    ends = np.array([len(ids)])
    whole = tagger.tag_texts(ids, ends, signs, window=len(ids))
    assert (tagger.tag_texts(ids, ends, signs) == whole).mean() > 0.995


def test_odd_texts(spark, tagger):
    rows = [(1, None), (2, ""), (3, "mail a@b.cc"), (3, "mail a@b.cc"), (4, "é🎉 +1 (743) 555-3824"), (5, "x " * 50_000 + "a@b.cc"), (None, "\x00")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", F.lit("clash"))
    found = [[tuple(s) for s in r.found if s.pattern] for r in docs.select(personal.personal_spans(tagger).alias("found")).collect()]
    mail = [("email", 5, 11, True)]
    assert found == [[], [], mail, mail, [("phone", 3, 20, True)], [("email", 100_000, 100_006, True)], []]
    assert docs.limit(0).select(personal.personal_spans(tagger)).count() == 0


def test_learns_without_texts(spark):
    tagger = personal.fit_tagger(spark.createDataFrame([(None,)], "text string"))
    assert list(personal.tagged_spans(tagger, [])) == []


def test_counts_and_digest_of_documents(spark, tables):
    found = {r.doc_id: r for r in personal.document_personal_data(spark, tables).collect()}
    for doc_id, text in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        spans = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if personal.sound(kind, m[0])]
        row = found.pop(doc_id)
        assert [row[f"n_{k}"] for k in personal.KINDS] == [sum(s[0] == k for s in spans) for k in personal.KINDS]
        listed = [":".join(map(str, s)) for s in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
    assert not found
