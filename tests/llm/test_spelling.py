"""Spelling variants against a comparison of all words, on words made up for the test."""

from collections import Counter
import re

import numpy as np

from snapshift.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def variants(spark, counts: dict[str, int]) -> dict:
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r.word: tuple(r[1:]) for r in rows}


def test_equals_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(4)
    alphabet = list("aabbcdé") + ["ÿ", "x"]
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice(alphabet, rng.integers(4, 12)))
        counts[word] = int(rng.integers(5, 5000))
        for _ in range(8):  # chains of words that lose, gain or swap a letter
            i, edit = int(rng.integers(len(word))), rng.integers(3)
            changed = word[:i] + ("" if edit == 0 else str(rng.choice(alphabet))) + word[i + (edit < 2) :]
            if len(changed) >= 4:
                word = changed
                counts[word] = int(rng.choice([5, 30, 150, 800, 4000, 20_000]))
    counts |= {"a" * n: 7**i for i, n in enumerate((9, 10, 11, 12, 2000, 2001), 1)}
    want = plain_variants(counts)
    assert any(want[w][1] != want[w][0] for w in want if want[w][0])  # some chains are longer than one step
    assert variants(spark, counts) == want


def test_large_keys_are_split(spark):
    counts = {f"zq{a}{b}{c}": 5 for a in "abcdef" for b in "abcdef" for c in "abcdef"}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = Counter(r.word for r in spelling.close_words(words, bucket_rows=10).collect())
    assert found == {w: 15 for w in counts}


def test_words_of_odd_texts(spark):
    texts = ["Straße STRASSE, straße!", None, "", "12 -- 34", "éÉéÉéÉ x" * 3, "W" * 50_000, "naïveté's naïveté"] * 3
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spelling.word_counts(docs, least=1).collect()}
    plain = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert found == {w: n for w, n in plain.items() if len(w) >= 6}
    assert spelling.document_variants(docs.limit(0)).count() == 0
