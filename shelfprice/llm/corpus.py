"""Corpus table readers and the holdout split excluded from all training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfprice.session import spread

FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text``, partitioned to use all cores even for a single small file."""
    return spread(read_documents(spark, data_dir).select("doc_id", "text"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels`` (``doc_id``, ``quality``, ``toxic``), excluding holdout documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())


def held_out() -> Column:
    """Check whether ``doc_id`` is in the deterministic 20% holdout used for model evaluation."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0).alias("held_out")
