"""How a corpus' filters interact: what each one removes at every place of every order.

Filters overlap, so what one removes depends on those that ran before it.  A
row is described by the set of filters it fails, and rows are counted by that
set.  From these counts alone, every order can be worked out:

1. A walk through all sets of filters in Gray-code order switches one filter
   on or off at a time.  Each count keeps the number of active filters that
   its rows fail, so a switch only touches the counts of the filter's own
   failures, and the survivors are kept as a running sum.
2. The survivors of each set are stored.  A step of an order removes the
   difference between the survivors before and after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A rule over a text, its words and their number; true means that the text fails.  Duplicates are found apart.
TEXT_FILTERS: dict[str, str] = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
DUPLICATE = "E"


def survivors(cells: np.ndarray) -> np.ndarray:
    """For every set of filters (a bit mask) the counts of the rows that pass all of them.

    ``cells[mask]`` counts the rows that fail exactly the filters of ``mask``;
    a second axis holds several kinds of counts.
    """
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)  # active filters that a cell's rows fail
    states = np.zeros_like(cells)
    states[0] = running = cells.sum(axis=0)
    active = 0
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        hit = masks & switched > 0
        if active & switched:
            running = running - cells[hit & (failures == 0)].sum(axis=0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + cells[hit & (failures == 0)].sum(axis=0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray, filters: Sequence[str]) -> pd.DataFrame:
    """One row per order of the filters and step; ``cells`` as for ``survivors``, counting all, good and toxic rows."""
    states = survivors(cells)
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = states[before] - states[after]
            failing = states[0, 0] - states[1 << f, 0]
            rows.append(("".join(filters[i] for i in order), step, f, states[after, 0], removed, failing - removed, cells[1 << f, 0], good, toxic))
            before = after
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    steps["shapley"] = steps.groupby("filter")["removed"].transform("sum")
    return steps.drop(columns="filter")


def filter_interactions(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """The effect of every filter at every step of every order, within each ``part``.

    ``cells`` has the columns ``part``, ``mask`` (bit i: fails filter i),
    ``rows``, ``good`` and ``toxic`` (longs), with one row per part and mask;
    masks without rows may be missing.  A part takes one task and at most
    2**filters rows; its result has a row per order and step.
    """

    def steps_of_part(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(filters), 3), np.int64)
        counts[part["mask"]] = part[["rows", "good", "toxic"]]
        steps = order_steps(counts, filters)
        steps.insert(0, "part", part["part"].iloc[0])
        return steps

    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return cells.groupBy("part").applyInPandas(steps_of_part, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def failed_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """Documents counted by language and by the set of filters that they fail, for ``filter_interactions``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; null texts count as empty
    and null languages as an empty name.  The last filter fails copies: of
    the rows with one text, all but the one with the smallest ``doc_id`` (a
    row without id comes last; of repeated rows one passes).  ``labels`` says
    which documents are good (``quality`` 1) and which ``toxic`` (1); a document
    that it lacks is neither, one that it repeats is what any of its rows says.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    mask = sum((F.expr(rule).cast("int") * (1 << i) for i, rule in enumerate(filters.values())), F.lit(0))
    docs = docs.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int"))
    known = labels.groupBy("doc_id").agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    docs = docs.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies of a text collapse before they are shuffled; only one of them can be the first.
    texts = docs.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    texts = texts.withColumn("passing", (place == 1).cast("bigint"))
    copy = 1 << len(filters)

    def counted(mask: Column, rows: Column) -> Column:
        return F.struct(mask.alias("mask"), rows.alias("rows"), (rows * F.col("good")).alias("good"), (rows * F.col("toxic")).alias("toxic"))

    both = F.array(counted(F.col("mask"), F.col("passing")), counted(F.col("mask") + copy, F.col("rows") - F.col("passing")))
    cells = texts.select("part", F.inline(both))
    return cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")])


def document_filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Effects of five filters on the corpus in all 120 orders: few words, few different words, capitals, symbols, copies."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return filter_interactions(failed_filters(docs, labels), [*TEXT_FILTERS, DUPLICATE])
