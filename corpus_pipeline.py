"""Prepares a text corpus for training: from raw documents to shuffled, encoded ones.

Each stage takes the documents that the stage before it kept.  All but the last
return them with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.language import detected_language, fit_language_model
from snapshift.llm.mixing import mixed
from snapshift.llm.quality import THRESHOLD, document_statistics, fit_quality_model, text_quality
from snapshift.llm.sentencepiece import default_model, with_pieces
from snapshift.llm.simhash import near_duplicates
from snapshift.llm.tables import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every language that ``lang`` names."""
    found = docs.withColumn("__found", detected_language(fit_language_model(docs)))
    return found.where(~F.col("__found.rejected")).drop("__found")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the classifier, trained on the ``labels`` table, predicts to be of bad quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    described = written(docs.select("doc_id", document_statistics("text").alias("statistics")), "statistics")
    model = fit_quality_model(described.join(labels, "doc_id"))
    scored = docs.withColumn("__score", text_quality(model))
    return scored.where(F.col("__score") >= THRESHOLD).drop("__score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so that different texts may share an id
    or have none.  A row without id only stays where no row of its group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    keyed = docs.withColumn("__row", key)
    surplus = near_duplicates(keyed, "__row").where("component_id != __row").select("__row").distinct()
    kept = keyed.join(written(surplus, "surplus"), "__row", "left_anti")
    return kept.dropDuplicates(["__row"]).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that all sources have the same share, in random order."""
    return mixed(docs, copy=None)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its piece ids and the text they decode to."""
    return with_pieces(docs, default_model())


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", balance_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
