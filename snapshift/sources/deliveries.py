"""Files as suppliers deliver them: ``<feed>/<feed day>/<delivery>/<file name>``.

Every delivery of a day has a folder of its own, whose names sort by time of
arrival.  A file that is delivered again replaces its former copy; the list of
the files that count is made from names alone, before any of them is opened.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from .files import list_dirs, list_files

#: The order of a day's lines: by file name, then by place in the file, however Spark splits it.
DELIVERY_ORDER = ["file_name", "file_block_start", "row_in_split"]


def delivered_days(spark: SparkSession, feed_folder: str) -> list[dt.date]:
    """The feed days that have a folder, ascending."""
    return [dt.date.fromisoformat(d) for d in list_dirs(spark, feed_folder)]


def current_files(spark: SparkSession, day_folder: str) -> list[str]:
    """Paths of a day's files, of each file name only the last delivered one."""
    newest: dict[str, str] = {}
    for path in list_files(spark, day_folder):
        delivery, _, name = path.partition("/")
        if name:
            newest[name] = max(newest.get(name, ""), delivery)
    return [f"{day_folder}/{delivery}/{name}" for name, delivery in sorted(newest.items())]


def read_delivered_lines(spark: SparkSession, day_folder: str) -> DataFrame:
    """The lines of a day's current files, with the columns of ``DELIVERY_ORDER``; an empty frame for a day without files.

    Lines end at a line feed, a carriage return or both.
    """
    files = current_files(spark, day_folder)
    if not files:
        return spark.createDataFrame([], "line string, file_name string, file_block_start bigint, row_in_split bigint")
    # The metadata hold the path as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    day = re.escape(day_folder.rstrip("/").rsplit("/", 1)[1])
    inside = F.regexp_extract(path, f"^.*?/{day}/[^/]+/(.*)", 1)
    return spark.read.text(files).select(
        F.col("value").alias("line"),
        inside.alias("file_name"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
        F.monotonically_increasing_id().alias("row_in_split"),
    )
