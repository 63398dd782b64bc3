"""Rule-based quality filter, run as a short-circuit cascade.

A text is kept if no rule rejects it, so rules can run in any order and the
rest can be skipped once one rejects.  Each rule's run time and share of
rejected texts are measured on a sample, and the rules run in order of
rejections per second.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.tables import written

WINDOW = 5

#: Rules over a text and its measures; true rejects.
RULES: dict[str, str] = {
    "words of unusual length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many symbols": "n_symbols > 0.1 * n_words",
    "repeated lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * (1 + length(text) - length(replace(text, '\\n', '')))",
    "mostly capitals": "2 * regexp_count(text, '[A-Z]') > word_chars",
    "a word again and again": "4 * regexp_count(text, '(?<![^ \\t-\\r])([^ \\t-\\r]+)[ \\t-\\r](?=\\\\1(?![^ \\t-\\r]))') > n_words",
    "words without letters": "3 * regexp_count(text, '(?<![^ \\t-\\r])[^\\\\p{L} \\t-\\r]+(?![^ \\t-\\r])') > n_words",
}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``; null counts as empty.

    Repeated windows are found by their 64-bit hashes: first whether a text has
    any, and only then where.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != "")
    docs = docs.withColumns({"__words": F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""), "__lines": lines})
    docs = docs.withColumn("n_words", F.size("__words").cast("bigint"))
    starts = F.slice("__words", F.lit(1), F.greatest(F.size("__words") - (WINDOW - 1), F.lit(0)))
    docs = docs.withColumn("__hashes", F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("__words", i + k) for k in range(1, WINDOW)])))
    placed = F.array_sort(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    unique = F.size(F.array_distinct("__hashes")) == F.size("__hashes")
    docs = docs.withColumn("__placed", F.when(~unique, placed))
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    again = F.filter("__placed", lambda x, k: same(x, F.get("__placed", k - 1)) | same(x, F.get("__placed", k + 1)))
    docs = docs.withColumn("__again", F.when(F.col("__placed").isNotNull(), F.array_sort(F.transform(again, lambda x: x["i"]))))
    covered = F.transform("__again", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("__again", k + 1) - i, F.lit(WINDOW))))
    return docs.withColumns(
        {
            "word_chars": F.length(F.array_join("__words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0).cast("bigint")),
        }
    ).drop("__words", "__lines", "__hashes", "__placed", "__again")


def cascade_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules' names by rejections per second on a sample, most first."""

    def run(rule: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        return time.perf_counter() - began, rejected

    run("false")
    idle, _ = run("false")
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = run(rule)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def passes(rules: dict[str, str], order: list[str]) -> Column:
    """True if no rule rejects; later rules are not evaluated once one does."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(F.coalesce(F.expr(rules[name]), F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, text: str = "text", rules: dict[str, str] = RULES, sample_rows: int = 2000) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    A text fails the base rule if it has fewer than ten words, or more than a
    fifth of its words lie in repeated windows.  ``sample_rows`` bounds the
    sample that decides the order of the other rules, never their verdict.
    """
    docs = docs.withColumn("text", F.coalesce(F.col(text), F.lit("")))
    sample = written(measured(docs.sample(0.05, seed=1).limit(sample_rows)), "rule-sample")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    out = measured(docs).withColumn("base_failed", failed)
    return out.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(rules, cascade_order(sample, rules))))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
