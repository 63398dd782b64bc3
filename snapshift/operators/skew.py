"""Joins that stay balanced when one key holds a large share of the rows.

The previous side of a change capture may hold many rows for one key (a
placeholder id collects every unmapped product); hash partitioning would send
all of them to one task.  ``hot_keys_of`` counts rows per key and lists every
key above a per-task budget, in a stored table, so that Spark knows its size
and broadcasts it only when it is small.  ``salted_left_join`` then spreads
each hot key's rows over enough salts to fit the budget, and replicates the
matching rows of the other side, whose keys are unique, once per salt.  Keys
below the budget join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..sources.files import stored

# Rows of one key a single task should handle at most.
DEFAULT_HOT_ROWS = 2_000_000


def hot_keys_of(big: DataFrame, keys, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The keys with more than ``hot_rows`` rows, and over how many ``_salts`` to spread each."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    return stored(counts.select(*keys, F.ceil(F.col("_n") / hot_rows).cast("int").alias("_salts")), "hot-keys")


def salted_left_join(big: DataFrame, unique: DataFrame, keys, hot: DataFrame) -> DataFrame:
    """``big LEFT JOIN unique`` on ``keys``, with hot keys split over salts.

    ``unique`` must hold at most one row per key; ``hot`` comes from
    ``hot_keys_of``.  The result equals the plain left join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot.isEmpty():
        return big.join(unique, keys, "left")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")))
    ).drop("_salts")
    unique_salted = unique.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1)))
    ).drop("_salts")
    return big_salted.join(unique_salted, [*keys, "_salt"], "left").drop("_salt")
