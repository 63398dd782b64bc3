"""Keeping one row per business key.

The kept row is the first by ``order_by`` (file order for line feeds), with any
ties broken by the remaining columns, so the choice never depends on how rows
are split into files or partitions and applying it twice changes nothing.

The plan is ``row_number() == 1`` over a window partitioned by the key.  Spark
turns that into a *partial* group limit before the shuffle, so a hot key (the
catalogue's placeholder id carries about a tenth of all lines) is cut to one
row per map task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T


def _orderable(data_type: T.DataType) -> bool:
    return not isinstance(data_type, (T.MapType, T.VariantType))


def dedup_by_key(df: DataFrame, keys, order_by, by=()) -> DataFrame:
    """One row per ``by + keys``: the first in ``order_by`` order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    group = [*by, *keys]
    ties = [f.name for f in df.schema.fields if f.name not in group + order_by and _orderable(f.dataType)]
    order = [F.col(c).asc_nulls_first() for c in order_by + ties]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_keep", F.row_number().over(w)).where(F.col("_keep") == 1).drop("_keep")
