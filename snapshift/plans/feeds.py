"""All text feeds from their delivered files to stored change runs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import run_id_of, run_time_for
from ..sources.changes import read_previous
from ..sources.deliveries import DELIVERY_ORDER, delivered_days, read_delivered_lines
from ..spec import Spec, specs_from_table
from .daily import daily_load


def load_days(spark: SparkSession, landing: str, spec: Spec, root: str) -> DataFrame:
    """Load a feed's delivered days in order, each against the stored output of the run before; ``run_day`` and the change rows.

    The first day is a first load.  Runs go below
    ``<root>/{staging,quarantine,changes}``; those that are finished already
    are not repeated.
    """
    out = []
    for day in delivered_days(spark, landing):
        run_id = run_id_of(run_time_for(day))
        previous = read_previous(spark, f"{root}/changes", columns=spec.names, before=run_id) if out else None
        changes = daily_load(
            spark, read_delivered_lines(spark, f"{landing}/{day}"), spec, run_time_for(day), previous=previous, order_by=DELIVERY_ORDER,
            staging=f"{root}/staging", quarantine=f"{root}/quarantine", output=f"{root}/changes", restart=True,
        )
        out.append(changes.select(F.lit(day).alias("run_day"), *spec.names, "valid_from", "valid_to", "op"))
    if not out:
        raise FileNotFoundError(f"no delivered days under {landing}")
    return reduce(DataFrame.unionByName, out)


def load_feeds(spark: SparkSession, landing: str, column_specs: DataFrame, feeds, root: str) -> DataFrame:
    """Load several feeds from ``<landing>/<feed>``, side by side, each by its declared spec and key.

    Raises before any file is read if a spec or its key is missing.  Returns
    ``feed``, ``run_day``, the row's ``fields`` in the order of its spec, and
    the audit columns.
    """
    specs = specs_from_table(column_specs, feeds)

    def load(feed: str) -> DataFrame:
        changes = load_days(spark, f"{landing}/{feed}", specs[feed], f"{root}/{feed}")
        return changes.select(F.lit(feed).alias("feed"), "run_day", F.array(*specs[feed].names).alias("fields"), "valid_from", "valid_to", "op")

    with ThreadPoolExecutor(len(specs)) as pool:
        return reduce(DataFrame.unionByName, pool.map(load, feeds))
