"""Spelling variants: rare words that differ from a frequent one by a single letter.

Words one edit apart are found through their pairs of neighbouring letters:

1. All letter pairs are ranked, rare ones first.  A word's prefix is its three
   rarest pairs, for one edit changes two pairs at most.
2. Of the prefix, dynamic programming chooses two pairs without a common
   letter that are rarest together, the word's pivots.  One edit leaves one of
   them as it is, so of two close words the one whose prefix ends at the rarer
   pair has a pivot in the other's prefix.
3. Pivots are looked up among prefixes.  An edit lies before or after the
   pivot.  On its other side both words are the same, so the pivot's place from
   that end is, too: a pair together with all letters to one end of its word,
   and the word's length, make one key.
4. The words that meet are compared letter by letter.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.llm.tables import written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Letter pairs are told apart by the low byte of both letters, which keeps their table at this size for any script.
PAIRS = 1 << 16


def count_words(letters: int, most: int = 200_000):
    """Function for ``mapInArrow``: counts of the words in a task's texts, handed on whenever ``most`` different ones are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) >= most:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        lower: Counter[str] = Counter()
        for word, n in counts.items():
            if len(word) >= letters:
                lower[word.translate(LOWER)] += n
        return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

    return run


def word_counts(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """Each ``word`` of the texts with A-Z in lower case, and how often it occurs (``n``).

    Words of fewer than ``letters`` code points or ``least`` occurrences are
    left out; a null text has no words.
    """
    counts = docs.select(text).mapInArrow(count_words(letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_pairs(word: str) -> np.ndarray:
    codes = np.frombuffer(word.encode("utf-32-le"), np.uint32) & 255
    return (codes[:-1] << 8 | codes[1:]).astype(np.int64)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(PAIRS, np.int64)
    for batch in batches:
        for word in batch["word"].to_pylist():
            np.add.at(counts, letter_pairs(word), 1)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"pair": found, "n": counts[found]})


def prefix_and_pivots(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[int], list[int], int]:
    """Places of the prefix and of the two pivots, and the prefix's last rank.

    ``ranks`` and ``counts`` describe the pairs of one word, three at least.
    Pairs that equal the last of the prefix belong to it, too.
    """
    last = int(np.partition(ranks, 2)[2])
    prefix = np.flatnonzero(ranks <= last).tolist()
    single: tuple[int, int] | None = None  # cheapest place that ends before the one at hand
    best: tuple[int, int, int] | None = None
    waiting = 0
    for place in prefix:
        while prefix[waiting] <= place - 2:
            option = (int(counts[prefix[waiting]]), prefix[waiting])
            single = min(single or option, option)
            waiting += 1
        if single:
            option = (single[0] + int(counts[place]), single[1], place)
            best = min(best or option, option)
    return prefix, list(best[1:]), last


def end_keys(word: str, place: int, lengths: tuple[int, ...]) -> list[int]:
    """Keys of the pair at ``place`` with all letters up to either end, for words of the given lengths."""
    ends = ("<" + word[: place + 2], ">" + word[place:])
    return [xxhash.xxh64_intdigest(f"{length}{end}") - (1 << 63) for length in lengths for end in ends]


def index_keys(counts: np.ndarray):
    """Function for ``mapInArrow``: each word's keys as an entry of the index (``own``) and as a search (``sought``)."""
    rank = np.empty(PAIRS, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(PAIRS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, sought, lasts = [], [], []
            for word in batch["word"].to_pylist():
                pairs, size = letter_pairs(word), len(word)
                prefix, pivots, last = prefix_and_pivots(rank[pairs], counts[pairs])
                own.append([key for p in prefix for key in end_keys(word, p, (size,))])
                sought.append([key for p in pivots for key in end_keys(word, p, (size - 1, size, size + 1))])
                lasts.append(last)
            keys = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pa.array(lasts, pa.int32()), pa.array(own, keys), pa.array(sought, keys)], ["word", "n", "last", "own", "sought"]
            )

    return run


def close_words(words: DataFrame, bucket_rows: int = 20_000) -> DataFrame:
    """Every two words one edit apart, both ways round: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` values of four code points or more, and
    their ``n``.  A key with more than ``bucket_rows`` words is split into
    parts, and each pair of parts is compared for itself.
    """
    counts = np.zeros(PAIRS, np.int64)
    for pair, n in words.select("word").mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    keyed = written(words.select("word", "n").mapInArrow(index_keys(counts), "word string, n long, last int, own array<long>, sought array<long>"), "word-keys")
    entries = keyed.select(F.explode("own").alias("key"), "word", "n", "last")
    searches = keyed.select(F.explode("sought").alias("key"), F.col("word").alias("by"), F.col("n").alias("by_n"), F.col("last").alias("by_last"))
    large = entries.groupBy("key").count().where(F.col("count") > bucket_rows)
    large = written(large.select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")), "large-word-keys")
    parts = F.coalesce("parts", F.lit(1))
    every = F.explode(F.sequence(F.lit(0), parts - 1))
    entries = entries.join(large, "key", "left").withColumn("part", F.pmod(F.hash("word"), parts)).withColumn("other", every).drop("parts")
    searches = searches.join(large, "key", "left").withColumn("other", F.pmod(F.hash("by"), parts)).withColumn("part", every).drop("parts")
    met = searches.join(entries, ["key", "part", "other"]).where("by_last <= last and by != word")
    met = met.where(F.levenshtein("by", "word", 1) == 1)
    both = F.array(
        F.struct(F.col("by").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
        F.struct(F.col("word"), F.col("by").alias("near"), F.col("by_n").alias("near_n")),
    )
    return met.select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that following ``form`` from word to word ends at.

    Every round doubles the steps that are taken at once.  ``forms`` must be
    free of circles.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(roots.join(further, "root", "left"), "steps")
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one edit away (of equally frequent ones
    the first in code-point order) if it occurs at least ``times`` as often,
    else null; ``times`` must exceed 1.  ``root`` follows the forms to the
    last.  ``n_near`` counts all words one edit away.  ``words`` as from
    ``word_counts``, with distinct words of four code points or more; an empty
    table gives no rows.
    """
    words = written(words.select("word", "n"), "words")
    near = close_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    found = words.join(near, "word", "left")
    form = F.when(-F.col("top.n") >= times * F.col("n"), F.col("top.near"))
    found = found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(form.isNotNull(), -F.col("top.n")).alias("form_n"))
    found = written(found, "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of whole texts (column ``text``)."""
    return spelling_variants(word_counts(docs))
