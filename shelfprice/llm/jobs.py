"""Corpus jobs, one per operator. Each reads a corpus directory and returns per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfprice.llm.corpus import (
    held_out,
    read_benchmark,
    read_documents,
    read_texts,
    read_training_labels,
)
from shelfprice.llm.decontamination import find_contamination
from shelfprice.llm.language import fit_language_model, identify_language
from shelfprice.llm.mixing import MixtureConfig, plan_mixture
from shelfprice.llm.near_duplicates import find_near_duplicate_groups
from shelfprice.llm.pii import detect_pii, fit_span_model, build_weak_examples
from shelfprice.llm.pii_patterns import KINDS
from shelfprice.llm.quality import fit_quality_model, score_quality, with_profile
from shelfprice.llm.recipe import TRAINING_MIXTURE, get_mixture_levels
from shelfprice.llm.repetition import measure_repetition
from shelfprice.llm.sharding import SHARD_BYTES, assign_shards
from shelfprice.llm.tokens import count_tokens, split_sections, load_vocabulary
from shelfprice.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfprice.session import checkpointed

__all__ = [
    "quality_scores",
    "toxicity_scores",
    "benchmark_overlap",
    "personal_data",
    "source_mixture",
    "languages",
    "shard_assignment",
    "repetition_report",
    "token_counts",
    "near_duplicates",
]


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score document quality with a model trained on positive and unlabelled examples."""
    profiles = checkpointed(with_profile(read_texts(spark, data_dir)).drop("text"))
    positive_labels = read_training_labels(spark, data_dir).filter(col("quality") == 1)
    positives = profiles.join(positive_labels, "doc_id", "left_semi")
    model = fit_quality_model(positives, unlabelled=profiles)
    return score_quality(profiles, model).select(
        "doc_id",
        held_out(),
        "score",
        _predict_label(threshold),
        lit(model.prior).alias("prior"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score document toxicity with a lexicon learned from the labelled documents."""
    docs = read_texts(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(),
        "score",
        _predict_label(threshold),
        _array_size("hits").alias("n_hits"),
        _array_size(F.filter("hits", lambda hit: hit["edits"] > 0)).alias(
            "n_misspelled"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and summarise the matched items."""
    contamination = find_contamination(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: email addresses, IP addresses, card numbers and phone numbers."""
    docs = read_texts(spark, data_dir)
    detections = detect_pii(docs, fit_span_model(build_weak_examples(docs)))
    validated_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(validated_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = TRAINING_MIXTURE
) -> DataFrame:
    """Plan which documents to sample for training, and how often, to meet the mixture weights."""
    plan = plan_mixture(read_documents(spark, data_dir), get_mixture_levels(), mixture)
    labels = (
        col("leaf")[i].alias(name)
        for i, name in enumerate(["domain", "lang", "source"])
    )
    return plan.select("doc_id", *labels, *plan.drop("doc_id", "leaf").columns)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on labelled, non-holdout documents."""
    model = fit_language_model(read_documents(spark, data_dir).filter(~held_out()))
    predictions = identify_language(read_texts(spark, data_dir), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def shard_assignment(
    spark: SparkSession, data_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Assign documents to shards, keeping each shard's total text size within ``max_bytes``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return assign_shards(docs.withColumn("n_bytes", n_bytes), max_bytes).drop("text")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(read_texts(spark, data_dir)).drop("text", "repeat_spans")


def token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count tokens per document, with a breakdown by first line and body."""
    docs = read_texts(spark, data_dir)
    counts = count_tokens(
        docs, split_sections("line", r"\n+"), load_vocabulary(rank_file)
    )
    line_tokens = col("sections.n_tokens").cast("array<long>")
    first_line_tokens = coalesce(get(line_tokens, 0), lit(0))
    total_line_tokens = aggregate(
        line_tokens, lit(0).cast("long"), lambda acc, x: acc + x
    )
    return counts.select(
        "doc_id",
        "n_tokens",
        first_line_tokens.alias("first_line_tokens"),
        (total_line_tokens - first_line_tokens).alias("body_tokens"),
        _array_size(line_tokens).alias("n_lines"),
        array_join(line_tokens.cast("array<string>"), ",").alias("line_tokens"),
        "n_crossing",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_texts(spark, data_dir))


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
