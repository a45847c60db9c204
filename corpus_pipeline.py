"""Pipeline that turns raw documents into training shards.

Each stage reads the previous stage's output. Results are written as Parquet to the session's
shared directory, so losing an executor only reruns tasks of the current stage.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfprice.llm.corpus import read_benchmark, read_documents
from shelfprice.llm.decontamination import drop_contaminated
from shelfprice.llm.mixing import sample_mixture
from shelfprice.llm.near_duplicates import drop_near_duplicates
from shelfprice.llm.recipe import TRAINING_MIXTURE, get_mixture_levels
from shelfprice.llm.repetition import drop_repetitive
from shelfprice.llm.sharding import assign_shards, repartition_by_shard
from shelfprice.session import build_session, shared_folder, spread


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the training mixture weights."""
    return sample_mixture(docs, get_mixture_levels(), TRAINING_MIXTURE)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition by shard."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's output under a new directory.

    The final output has one file per shard, in ``sharding/shard_id=N``.
    """
    base_dir = output_dir or f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spread(read_documents(spark, sf_dir))
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = f"{base_dir}/{name}"
        stage_df.write.parquet(
            path, partitionBy="shard_id" if stage is sharding else None
        )
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
