"""Mixing sources to target weights by Poisson replication.

Every source has a mean number of copies that brings it to its target share.
Each document draws its own number of copies from the Poisson distribution
with that mean, by inverting it at a number hashed from the document and a
seed, so that the draw needs no coordination and a rerun repeats it.  A large
mean is split into equal parts, each with a hash of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.tables import written

#: A larger mean is drawn as a sum of equal parts of at most this mean, as sums of Poisson variables are Poisson variables.
MOST_MEAN = 64.0


def poisson_steps(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, as far as a double tells them from 1.

    Works with logarithms, so that a large mean does not underflow.
    """
    enough = F.ceil(mean + 9 * F.sqrt(mean) + 30).cast("int")
    first = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k)
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(state["steps"], total).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), enough), first, add, lambda s: s["steps"])


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number from 0 up to 1, hashed from the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mixed(
    docs: DataFrame, weights: DataFrame | None = None, source: str = "source", key: tuple[str, ...] = ("doc_id", "text"), seed: int = 0,
    copy: str | None = "copy",
) -> DataFrame:
    """``docs`` repeated so that sources reach their target shares of about as many rows, in random order.

    ``weights`` has a row per source with its ``weight``; without it all
    sources weigh the same.  A source without a row or with a weight of null,
    zero or less is left out, and null counts as a source.  The ``key`` columns
    tell rows apart: rows with equal keys get equally many copies.  Column
    ``copy`` numbers the copies of a row from 1, in place of any column of that
    name; ``None`` leaves it out.
    """
    sizes = written(docs.groupBy(F.col(source).alias("__source")).count(), "source-sizes")
    if weights is None:
        shares = sizes.withColumn("__weight", F.lit(1.0))
    else:
        given = weights.select(F.col(source).alias("__given"), F.col("weight").cast("double").alias("__weight"))
        shares = sizes.join(given, F.col("__source").eqNullSafe(F.col("__given"))).where("__weight > 0")
    rows = sizes.agg(F.sum("count")).first()[0] or 0
    total = shares.agg(F.sum("__weight")).first()[0] or 1.0
    mean = F.col("__weight") * (rows / total) / F.col("count")
    parts = F.greatest(F.ceil(mean / MOST_MEAN), F.lit(1)).cast("int")
    steps = written(shares.select("__source", parts.alias("__parts"), poisson_steps(mean / parts).alias("__steps")), "source-rates")
    drawn = docs.join(steps, F.col(source).eqNullSafe(F.col("__source")))
    below = lambda point: F.size(F.filter("__steps", lambda s: s <= point))
    parts = F.transform(F.sequence(F.lit(1), F.col("__parts")), lambda part: below(uniform(seed, *key, part)))
    copies = F.when(F.col("__parts") == 1, below(uniform(seed, *key))).otherwise(F.aggregate(parts, F.lit(0), lambda a, n: a + n))
    drawn = drawn.withColumn("__copies", copies).where("__copies > 0")
    drawn = drawn.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    # Rows go to a random place: a random task, and a random position there.
    place = F.xxhash64(F.lit(seed + 1), *key, "__copy")
    drawn = drawn.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
    drawn = drawn.drop("__source", "__parts", "__steps", "__copies", "__place")
    return drawn.drop(copy).withColumnRenamed("__copy", copy) if copy else drawn.drop("__copy")


def balanced_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus with every source at the same share, shuffled; ``copy`` numbers the copies of a document."""
    return mixed(spark.read.parquet(f"{tables}/documents.parquet"))
