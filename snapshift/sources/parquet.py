"""Typed Parquet deliveries read under a declared spec.

A Parquet file carries its own schema.  A column of the wrong physical type
fails the read, but a *missing* column silently reads as NULL, which would
quarantine every row.  ``read_parquet`` therefore compares the schema of every
file (footers only) with the spec before any row is read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, types as T

from ..spec import Spec, parse_type_word

_TYPE_NAMES = {
    T.IntegerType: "int", T.LongType: "long", T.ShortType: "short", T.ByteType: "byte",
    T.DoubleType: "double", T.FloatType: "float", T.StringType: "string", T.BooleanType: "boolean",
    T.DateType: "date", T.TimestampType: "timestamp", T.TimestampNTZType: "timestamp",
}

# Delivered type names a declared type word accepts.
_ACCEPTS = {
    "int": ("int",), "long": ("long",), "double": ("double",), "float": ("float",),
    "decimal": ("decimal",), "boolean": ("boolean",), "date": ("date", "timestamp"),
    "timestamp": ("date", "timestamp"), "string": ("string",),
}


def type_name(data_type: T.DataType) -> str:
    if isinstance(data_type, T.DecimalType):
        return "decimal"
    return _TYPE_NAMES.get(type(data_type), data_type.simpleString())


def schema_report(schema: T.StructType, spec: Spec) -> list[tuple]:
    """``(column, type word, found type, ok)`` for each declared column."""
    found = {f.name: f.dataType for f in schema.fields}
    out = []
    for name, word in spec.columns:
        kind = parse_type_word(word).kind
        got = type_name(found[name]) if name in found else None
        out.append((name, word, got, got is not None and got in _ACCEPTS[kind]))
    return out


def file_schemas(spark: SparkSession, path: str, at_once: int = 32) -> dict[str, T.StructType]:
    """The schema of every file below ``path``, from footers alone, ``at_once`` files at a time.

    Spark takes the schema of a folder from one of its files, so a column that
    another one lacks would read as NULL, or be lost, depending on their order.
    """
    files = sorted(unquote(f) for f in spark.read.parquet(path).inputFiles())
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)))


def delivery_report(spark: SparkSession, path: str, spec: Spec) -> list[tuple]:
    """``schema_report`` over all files, with the file: for each column the first file that it doesn't fit, else the first file."""
    reports = [[(*column, file) for column in schema_report(schema, spec)] for file, schema in file_schemas(spark, path).items()]
    return [min(column, key=lambda c: c[3]) for column in zip(*reports)]


def read_parquet(spark: SparkSession, path: str, spec: Spec) -> DataFrame:
    """Parquet deliveries of which every file fits the spec; raises before reading rows, naming file and column."""
    bad = [c for c in delivery_report(spark, path, spec) if not c[3]]
    if bad:
        problems = "; ".join(f"{file}: {name} is {found or 'missing'}, declared {word}" for name, word, found, _, file in bad)
        raise ValueError(f"delivered schema does not match the spec: {problems}")
    return spark.read.parquet(path)
