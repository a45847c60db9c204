"""Check jobs that produce exact results against their brute-force reference SQL."""

from shelfprice.llm import jobs, jobs_sql
from tests.support import assert_matches_sql


def test_benchmark_overlap(spark, medium_dir):
    overlap = jobs.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(overlap, jobs_sql.BENCHMARK_OVERLAP_SQL, medium_dir)


def test_near_duplicate_groups(spark, medium_dir):
    groups = jobs.near_duplicates(spark, medium_dir)
    assert_matches_sql(groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, medium_dir)


def test_base_quality_rules(spark, medium_dir):
    base_metrics = jobs.repetition_report(spark, medium_dir).drop(
        "covered_chars", "longest_repeat", "kept"
    )
    assert_matches_sql(base_metrics, jobs_sql.BASE_QUALITY_RULES_SQL, medium_dir)
