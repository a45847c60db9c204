from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, when

import corpus_pipeline
from shelfprice.llm import __main__ as command_line
from shelfprice.llm import frames, jobs
from shelfprice.llm.corpus import held_out
from tests.builders import build_arrow_table
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, table, words
from tests.support import assert_same_frames, collect_by_key, collect_sorted_column


def write_corpus(data_dir, rows):
    docs = table(rows)
    pq.write_table(
        docs.append_column("kept", docs["source"]), data_dir / "documents.parquet"
    )
    benchmark_rows = [(1, " ".join(words("exam", 15)))]
    pq.write_table(
        build_arrow_table("item_id bigint, text string", benchmark_rows),
        data_dir / "benchmark.parquet",
    )


@pytest.mark.parametrize(
    "bound", [frames.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch, bound):
    texts_by_id = {
        10: generate_text(10, 12) * 9,
        11: generate_text(11),
        12: generate_text(11) + " Copied.",
        13: f"{generate_text(13)} {' '.join(words('exam', 11))}",
    }
    upsampled_row = (14, generate_text(14), "en", "src17")
    write_corpus(
        tmp_path,
        [
            *EDGE_CASE_ROWS,
            upsampled_row,
            *((*row, "en", "web") for row in texts_by_id.items()),
        ],
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", bound)
    shards = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    def read_stage_ids(stage):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "kept"]
        return collect_sorted_column(stage_df, "doc_id")

    assert read_stage_ids("quality_rules") == [None, 4, 5, 5, 11, 12, 13, 14]
    assert read_stage_ids("near_dedup") == [None, 4, 5, 11, 13, 14]
    assert read_stage_ids("decontamination") == [None, 4, 5, 11, 14]
    assert read_stage_ids("mixing").count(14) == 2
    assert collect_sorted_column(
        shards.filter("shard_id > 0"), "doc_id"
    ) == read_stage_ids("mixing")
    files = (tmp_path / "stages" / "sharding").rglob("*.parquet")
    assert [file.parent.name for file in files] == ["shard_id=1"]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    write_corpus(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    write_corpus(tmp_path, [generate_text(1), "too short"])
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["repetition_report", str(tmp_path), str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_by_key(report, "doc_id", "kept") == {0: True, 1: False}


def test_holdout_split_selects_one_fifth_of_ids_by_hash(spark):
    ids = spark.range(-5, 50).toDF("doc_id").select("doc_id", held_out())
    expected = {n: crc32(str(n).encode()) % 5 == 0 for n in range(-5, 50)}
    assert collect_by_key(ids, "doc_id", "held_out") == expected


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.languages]
)
def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path, job):
    corruptions_by_table = {
        "documents": {"lang": lit("xx"), "source": lit("other")},
        "labels": {"quality": 1 - col("quality"), "toxic": 1 - col("toxic")},
    }
    for name, corruptions in corruptions_by_table.items():
        overrides = {
            column: when(held_out(), expr).otherwise(col(column))
            for column, expr in corruptions.items()
        }
        corrupted_df = spark.read.parquet(f"{small_dir}/{name}.parquet").withColumns(
            overrides
        )
        corrupted_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_frames(job(spark, tmp_path), job(spark, small_dir))


def test_filter_by_ids_supports_full_int64_range(make):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    df, ids_df = (
        make.frame("id bigint", zip(values)) for values in ([None, *ids], ids[::2])
    )
    assert (
        collect_sorted_column(frames.filter_by_ids(df, "id", ids_df), "id") == ids[::2]
    )
    assert collect_sorted_column(
        frames.filter_by_ids(df, "id", ids_df, "left_anti"), "id"
    ) == [None, *ids[1::2]]


@pytest.mark.parametrize(
    "width, join", [(10, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_broadcast_respects_byte_limit(spark, monkeypatch, capsys, width, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    labels = spark.range(3).withColumn("label", array(lit("x" * width)))
    spark.range(9).join(frames.broadcast_if_small(labels), "id").explain()
    assert join in capsys.readouterr().out


def test_hash_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 9, 0, 1 + int(id < 900)) AS c")
    sample = frames.sample_by_hash(df, 300, balanced_by="c")
    counts = collect_by_key(sample.groupBy("c").count(), "c", "count")
    assert (
        sum(counts.values()) == 300
        and counts[0] == 9
        and abs(counts[1] - counts[2]) < 60
    )
    assert_same_frames(frames.sample_by_hash(df.repartition(3), 300, "c"), sample)
