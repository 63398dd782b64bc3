"""What readers of the catalogue's change runs need: catching up, joining up renumbered products, pricing sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.times import run_time_column, run_time_for
from ..operators.skew import hot_keys_of, salted_left_join
from ..sources.lines import feed_days
from .catalog import catalog_lines, dedup_catalog, replay_changes, validated_catalog

VALUES = ["prod", "desc", "price"]


def renumbered_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products that a run deletes and inserts again under another id.

    A deleted and an inserted row are one product when they alone, of all
    deleted and inserted rows of their run, hold these texts; products that
    share their texts with others are left out.
    """
    moved = replay_changes(spark, tables).where(F.col("op").isin("D", "I"))
    gone, new = F.col("op") == "D", F.col("op") == "I"
    pairs = moved.groupBy("run_day", *VALUES).agg(
        F.count_if(gone).alias("gone"), F.count_if(new).alias("new"),
        F.max(F.when(gone, F.col("id"))).alias("old_id"), F.max(F.when(new, F.col("id"))).alias("new_id"),
    )
    return pairs.where("gone = 1 AND new = 1").select("run_day", "old_id", "new_id", *VALUES)


def net_changes(rows: DataFrame, days: list[dt.date], keys, values) -> DataFrame:
    """One row per key whose state differs between the first and the last of ``days``.

    ``rows`` holds the rows current after each day's run, one per ``feed_day``
    and key.  ``op`` tells whether the key was added, removed or altered;
    ``valid_from`` is the time of the last run that changed its state.  Keys
    that came and went, or changed and changed back, are left out.
    """
    last = len(days) - 1
    index = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    times = F.array(*[F.lit(run_time_for(d).isoformat(sep=" ")).cast("timestamp_ntz") for d in days])
    states = rows.where(F.col("feed_day").isin(days)).select(*keys, F.element_at(index, F.col("feed_day")).alias("_d"), F.struct(*values).alias("_state"))
    # A state begins with a run when the run before left another one or none, and ends with the next run when that leaves none.
    order = Window.partitionBy(*keys).orderBy("_d")
    goes_on = (F.lag("_d").over(order) == F.col("_d") - 1) & F.lag("_state").over(order).eqNullSafe(F.col("_state"))
    begins = F.when((F.col("_d") > 0) & ~F.coalesce(goes_on, F.lit(False)), F.col("_d"))
    ends = F.when((F.col("_d") < last) & ~F.coalesce(F.lead("_d").over(order) == F.col("_d") + 1, F.lit(False)), F.col("_d") + 1)
    sides = states.withColumn("_changed", F.greatest(begins, ends)).groupBy(*keys).agg(
        F.max(F.when(F.col("_d") == 0, F.col("_state"))).alias("before"), F.max(F.when(F.col("_d") == last, F.col("_state"))).alias("after"),
        F.max("_changed").alias("_changed"),
    )
    op = F.when(F.col("before").isNull(), "I").when(F.col("after").isNull(), "D").otherwise("U")
    return sides.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *keys, op.alias("op"), F.coalesce("after", "before").alias("_now"), F.element_at(times, F.col("_changed") + 1).alias("valid_from")
    ).select(*keys, "op", "_now.*", "valid_from")


def catch_up_changes(spark: SparkSession, tables: str, applied: dt.date = dt.date(2026, 5, 3)) -> DataFrame:
    """One net change per product for a reader that has applied the runs up to feed day ``applied`` and missed all later ones."""
    lines = catalog_lines(spark, tables)
    days = [d for d in feed_days(lines) if d >= applied]
    if applied not in days:
        raise ValueError(f"no run of feed day {applied}")
    # A run leaves exactly its day's deduplicated rows current.
    today = dedup_catalog(validated_catalog(lines.where(F.col("feed_day") >= F.lit(applied))))
    return net_changes(today, days, ["id"], VALUES)


def priced_sales(spark: SparkSession, tables: str, sales: DataFrame) -> DataFrame:
    """``sales`` with the catalogue ``price`` in force when each took place.

    A sale has the ``id`` text of its product and its time, ``sold_at``.  A
    run's prices hold until the next run.  The price is NULL for a sale before
    the first run and for a product that the run in force does not hold.
    """
    lines = catalog_lines(spark, tables)
    runs = F.array(*[F.lit(run_time_for(d).isoformat(sep=" ")).cast("timestamp_ntz") for d in feed_days(lines)])
    # Every sale names the one run that prices it, so that the join is by equal keys, not by ranges of time.
    dated = sales.withColumn("_run", F.array_max(F.filter(runs, lambda run: run <= F.col("sold_at"))))
    prices = dedup_catalog(validated_catalog(lines)).select("id", run_time_column("feed_day").alias("_run"), F.col("price").cast("double").alias("price"))
    keys = ["id", "_run"]
    return salted_left_join(dated, prices, keys, hot_keys_of(dated.select(*keys), keys)).select(*sales.columns, "price")
