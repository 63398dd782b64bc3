"""snapshift: data-quality checks and change capture for daily table snapshots, on Spark.

Feeds arrive as delimited text lines or typed Parquet deliveries.  The library
validates every row against a declared spec, quarantines bad rows with their
reasons, keeps one row per business key and compares each snapshot with the
previous output to emit slowly-changing-dimension (type 2) insert, update and
delete rows.  Everything is built from DataFrame operations, so Spark plans,
partitions and shuffles the work.
"""

from .spec import CATALOG_SPEC, STOCK_SPEC, TYPED_SPEC, Spec, parse_type_word, spec_from_table

__all__ = ["CATALOG_SPEC", "STOCK_SPEC", "TYPED_SPEC", "Spec", "parse_type_word", "spec_from_table"]
