"""Language, quality, rules and URL filters: held-out accuracy, brute force and odd rows."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshift.llm import language, quality, rules, urls

ODD = [(1, None), (2, ""), (3, "12 -- 34"), (4, "a"), (4, "a"), (5, "w " * 30_000), (None, "the cat and the dog")]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with a column that other columns' names resemble."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x"))


def test_languages_of_unseen_documents(spark, tables):
    found = language.document_languages(spark, tables.replace("sf0.001", "sf0.01")).where("held_out")
    docs = spark.read.parquet(tables.replace("sf0.001", "sf0.01") + "/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right, rejected = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and rejected < 0.02


def test_rejects_unlearnt_languages_and_random_letters(spark, tables):
    """While unseen texts of the learnt languages stay, cut short or whole."""
    docs = spark.read.parquet(tables.replace("sf0.001", "sf0.01") + "/documents.parquet").where(F.size(F.array_distinct(F.split("text", r"\s+"))) >= 40)
    new = F.col("doc_id") % 4 == 2
    model = language.fit_language_model(docs.where(~new & (F.col("lang") != "es")))
    rng = np.random.default_rng(5)
    # Made up for the test: words of random letters.
    garbled = [(" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10))) for _ in range(n)), "random") for n in range(10, 1000, 10)]
    known = docs.where(new & (F.col("lang") != "es"))
    texts = docs.where("lang = 'es'").select("text", F.lit("unlearnt").alias("kind"))
    texts = texts.union(known.select("text", F.lit("learnt"))).union(known.select(F.substring("text", 1, 100), F.lit("short")))
    texts = texts.union(spark.createDataFrame(garbled, texts.schema))
    found = texts.select("kind", language.detected_language(model).alias("found"))
    share = dict(found.groupBy("kind").agg(F.avg(F.col("found.rejected").cast("int"))).collect())
    assert share["unlearnt"] > 0.98 and share["random"] > 0.98
    assert share["learnt"] < 0.02 and share["short"] < 0.05


def test_main_language_of_a_very_long_text(spark):
    """A short part in another language, with more different words, doesn't outweigh it."""
    en, de = "the cat sat ", "der Hund und die Katze schlafen heute "
    model = language.fit_language_model(spark.createDataFrame([(en, "en"), (de, "de")], "text string, lang string"))
    mixed = spark.createDataFrame([(en * 200_000 + de * 260,)], "text string")
    assert mixed.select(language.detected_language(model)["lang"]).first()[0] == "en"


def test_language_of_odd_texts(spark, odd):
    examples = spark.createDataFrame([("the cat and the dog sat", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.fit_language_model(examples)
    found = [(r.doc_id, r.found.lang, r.found.rejected) for r in odd.select("doc_id", language.detected_language(model).alias("found")).collect()]
    assert found[:3] == [(i, "und", True) for i in (1, 2, 3)]
    assert found[-1] == (None, "en", False)
    assert odd.limit(0).select(language.detected_language(model)).count() == 0


def test_language_without_examples(spark, odd):
    model = language.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    found = [(r.found.lang, r.found.rejected) for r in odd.select(language.detected_language(model).alias("found")).collect()]
    assert found == [("und", i < 3) for i in range(len(ODD))]


def test_quality_of_unseen_documents(spark, tables):
    tables = tables.replace("sf0.001", "sf0.01")
    found = quality.document_quality(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_of_odd_texts(spark, odd):
    model = quality.fit_quality_model(spark.createDataFrame([], "statistics array<double>, label int"))
    assert [r[0] for r in odd.select(quality.text_quality(model)).collect()] == [0.5] * len(ODD)
    sizes = odd.select(F.size(quality.document_statistics("text"))).distinct().collect()
    assert [r[0] for r in sizes] == [quality.STATISTICS]
    assert odd.limit(0).select(quality.text_quality(model)).count() == 0


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark, odd, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))
    docs = docs.union(spark.createDataFrame([(9, "a b c d e a b c d e f\n\n x\n x\n\tx"), (10, "  🎉 é\x0bz\x0c"), (11, "a a a a a a")], docs.schema))
    for r in rules.judged(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text), r.doc_id
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_order_of_rules_never_changes_the_verdict(spark, tables):
    docs = rules.measured(spark.read.parquet(f"{tables}/documents.parquet"))
    order = rules.cascade_order(docs, rules.RULES)
    assert sorted(order) == sorted(rules.RULES)
    either = docs.select((rules.passes(rules.RULES, order) != rules.passes(rules.RULES, order[::-1])).alias("differ"))
    assert either.where("differ").count() == 0


def test_url_parts_and_rules(spark):
    cases = {
        "HTTPS://M.Example.ORG/es/1?x#y": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com?q=http://b.com/de/": ("a.com", "", None, "allow"),
        "http://casino-win.example.net/x": ("casino-win.example.net", "/x", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = urls.filtered_urls(pages, urls.labelled_urls(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())


def test_urls_with_words_the_training_table_lacks(spark):
    """Some unwanted hosts are found, few ordinary ones are blocked.  All URLs are made up for the test."""
    words = {
        "unwanted": "gambling roulette lottery betting bingo blackjack wager nude hentai erotic hookup cialis tramadol steroids diet replica phishing trojan keygen popunder adserver affiliate promo payday",
        "ordinary": "cinema bakery physics farmers teacher hospital poetry biology railway village church football chess cycling airport economy painting astronomy parliament weaving pottery novels sailing geology",
    }
    parts = {"unwanted": "lucky instant secret super deal".split(), "ordinary": "little young county national society".split()}
    rows = []
    for kind in words:
        for i, word in enumerate(words[kind].split()):
            for k, (end, lang) in enumerate(product(("com", "net", "org"), ("en", "de"))):
                part = parts[kind][(i + k) % 5]
                host = (f"{part}-{word}", f"www.{word}-{part}", f"blog.{word}{part}", word)[k % 4]
                rows.append((kind, f"https://{host}.example.{end}/{lang}/{(i * 41 + k * 97) % 9999}"))
    pages = spark.createDataFrame(rows, "kind string, url string")
    found = urls.filtered_urls(pages, urls.labelled_urls(spark), rules=[], keep=("kind",))
    blocked = dict(found.groupBy("kind").agg(F.avg((F.col("verdict") == "block").cast("int"))).collect())
    assert blocked["unwanted"] > 0.1 and blocked["ordinary"] < 0.05
