"""Reading delimited-text feeds.

Two shapes of input carry lines:

* raw delimited files, read with ``read_lines`` (one row per line, no header
  handling: a header line is an ordinary line and fails validation);
* ingest tables of lines (``line_id, feed_day, file_name, line_no,
  received_at, line``), where ``line_id`` is the order of ingest and so the
  file order within a file.

Either way the job needs a *file order* to pick the surviving duplicate of a
key.  Plain text files have no row index, so ``read_lines`` records the file
path, the split's start offset and a per-split increasing id at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

FILE_ORDER = ["file_path", "file_block_start", "row_in_split"]


def read_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Delimited text files as ``line`` rows, with the columns of FILE_ORDER."""
    df = spark.read.text(glob)
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
        F.monotonically_increasing_id().alias("row_in_split"),
    )


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A Parquet table ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def lines_of_day(lines: DataFrame, day, day_col: str = "feed_day") -> DataFrame:
    """Lines of one feed day (pushed down to the Parquet scan)."""
    if not isinstance(day, dt.date):
        day = dt.date.fromisoformat(str(day))
    return lines.where(F.col(day_col) == F.lit(day))


def feed_days(df: DataFrame, day_col: str = "feed_day") -> list[dt.date]:
    """The distinct feed days, ascending (a handful of values per year)."""
    return [r[0] for r in df.select(day_col).distinct().orderBy(day_col).collect()]


def first_day(df: DataFrame, day_col: str = "feed_day") -> dt.date:
    value = df.agg(F.min(day_col)).first()[0]
    if value is None:
        raise ValueError("the input holds no rows")
    return value
