from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import read_table
from shelfprice.sources.schemas import INVENTORY_FEATURES
from shelfprice.sources.tables import (
    DatePartitionedTable,
    VersionedTable,
    create_small_df,
)
from tests.builders import day
from tests.support import assert_same_frames, collect_sorted_column

KEYED_SCHEMA = "name string, value int"
DATED_SCHEMA = "value int, day date"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "a table")


def inject_write_failure(df):
    """Return a DataFrame that raises mid-write on the row whose value is 2."""
    failing_value = when(col("value") == 2, raise_error("power cut")).otherwise(
        col("value")
    )
    return df.repartition(2).withColumn("value", failing_value)


def test_unwritten_table_reads_as_empty(folder):
    for table in (
        VersionedTable(folder, DATED_SCHEMA),
        DatePartitionedTable(folder, DATED_SCHEMA, "day"),
    ):
        assert table.read().dtypes == [("value", "int"), ("day", "date")]
        assert table.read().count() == 0


@pytest.mark.parametrize("write", [VersionedTable.replace, VersionedTable.upsert])
def test_failed_write_is_not_visible_to_readers(make, folder, write):
    table = VersionedTable(folder, KEYED_SCHEMA, ["name"])
    table.replace(make.frame(KEYED_SCHEMA, [("a", 0)]))
    snapshot_df = table.read()
    updates_df = make.frame(KEYED_SCHEMA, [("a", 1), ("b", 2)])
    with pytest.raises(Exception, match="power cut"):
        write(table, inject_write_failure(updates_df))
    assert collect_sorted_column(table.read(), "value") == [0]
    write(table, updates_df)
    assert collect_sorted_column(table.read(), "value") == [1, 2]
    assert collect_sorted_column(snapshot_df, "value") == [0]


@pytest.mark.parametrize("max_patches", [2, 10])
def test_upsert_replaces_all_rows_per_key_with_or_without_compaction(
    make, folder, max_patches
):
    table = VersionedTable(folder, KEYED_SCHEMA, ["name"], max_patches=max_patches)
    steps = [
        ([("a", 1), ("a", 2), (None, 3), ("", 4)], [], [1, 2, 3, 4]),
        ([("a", 5), (None, 6)], [], [4, 5, 6]),
        ([("b", 7), ("b", 7)], ["a", "b"], [4, 6, 7, 7]),
        ([("a", 8)], [None], [4, 7, 7, 8]),
        ([], ["", "a", "b"], []),
    ]
    for rows, delete_keys, expected in steps:
        delete_keys_df = make.frame("name string", [(name,) for name in delete_keys])
        assert table.upsert(
            make.frame(KEYED_SCHEMA, rows), delete_keys_df
        ).count() == len(rows)
        assert collect_sorted_column(table.read(), "value") == expected
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in table.superseded()}
    assert len(active_dirs) <= max_patches and not active_dirs & superseded_dirs
    assert bool(superseded_dirs) == (max_patches == 2)


def test_partitions_are_read_and_compacted_independently(make, folder):
    def count_active_dirs():
        return len({Path(file).parent for file in table.read().inputFiles()})

    table = VersionedTable(
        folder, KEYED_SCHEMA, ["name"], "left(name, 1)", max_patches=3
    )
    table.replace(
        make.frame(KEYED_SCHEMA, [("a1", 0), ("a2", 0), ("b1", 0), (None, 0)]),
        kind="mine",
    )
    for value, expected_dir_count in ((1, 5), (2, 7), (3, 6), (4, 4)):
        table.upsert(make.frame(KEYED_SCHEMA, [("a1", value), ("b1", -value)]))
        assert collect_sorted_column(table.read(), "value") == [-value, 0, 0, value]
        assert count_active_dirs() == expected_dir_count
    single_key_df = table.read(make.frame(KEYED_SCHEMA, [("a1", None)]))
    assert collect_sorted_column(single_key_df, "value") == [4]
    assert {Path(file).parent.name for file in single_key_df.inputFiles()} == {"part=a"}
    assert table.notes() == {"kind": "mine"}


def test_patch_contains_only_changed_rows(spark, make, folder):
    table = VersionedTable(folder, KEYED_SCHEMA, ["name"])
    table.replace(make.frame(KEYED_SCHEMA, [(str(n), n) for n in range(100)]))
    inserted_df = table.insert_new(make.frame(KEYED_SCHEMA, [("1", -1), ("new", -2)]))
    assert collect_sorted_column(
        spark.read.parquet(str(max(Path(folder.path).iterdir()))), "value"
    ) == [-2]
    assert collect_sorted_column(inserted_df, "value") == [-2]
    assert collect_sorted_column(table.read(), "value") == [-2, *range(100)]


def test_partition_overwrite_preserves_other_partitions_and_snapshots(make, folder):
    table = VersionedTable(folder, DATED_SCHEMA, part="day")
    table.replace_parts(
        make.frame(DATED_SCHEMA, [(1, day(1)), (2, day(2)), (3, day(3))])
    )
    snapshot_df = table.read()
    with pytest.raises(Exception, match="power cut"):
        table.replace_parts(
            inject_write_failure(make.frame(DATED_SCHEMA, [(9, day(1)), (2, day(2))]))
        )
    assert collect_sorted_column(table.read(), "value") == [1, 2, 3]
    table.replace_parts(make.frame(DATED_SCHEMA, [(20, day(2))]), [day(3), day(4)])
    assert collect_sorted_column(table.read(), "value") == [1, 20]
    assert collect_sorted_column(table.read_parts([day(2), day(9)]), "value") == [20]
    assert table.missing_parts(map(day, range(6))) == [day(0), day(5)]
    assert collect_sorted_column(snapshot_df, "value") == [1, 2, 3]


def test_create_small_df_preserves_types_with_all_null_column(spark):
    metrics_df = create_small_df(
        spark, [{"version": 1, "error": None}], "version int, error double"
    )
    assert metrics_df.dtypes == [("version", "int"), ("error", "double")]
    assert tuple(metrics_df.first()) == (1, None)


def test_append_new_skips_existing_rows(make, folder):
    table = DatePartitionedTable(folder, DATED_SCHEMA, "day")
    table.append_new(make.frame(DATED_SCHEMA, []), "value")
    table.append_new(make.frame(DATED_SCHEMA, [(1, day(1))]), "value")
    table.append_new(
        make.frame(DATED_SCHEMA, [(1, day(1)), (2, day(1)), (3, day(2))]), "value"
    )
    assert collect_sorted_column(table.read(), "value") == [1, 2, 3]


@pytest.mark.parametrize("source_format", ["json", "orc", "csv"])
def test_non_parquet_formats_preserve_leading_zeros(spark, make, folder, source_format):
    expected_df = make(
        INVENTORY_FEATURES, {"item_id": "007", "price_history_7d": "[1, 2]"}
    )
    expected_df.write.save(folder.path, source_format)
    actual_df = read_table(spark, INVENTORY_FEATURES, source_format, path=folder.path)
    assert_same_frames(actual_df, expected_df)
