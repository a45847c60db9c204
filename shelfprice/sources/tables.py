"""Versioned and append-only tables backed by plain files. Both support idempotent writes.

A table supports a single writer and any number of concurrent readers. A table that has never
been written reads as empty. Writes never modify or delete existing files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from heapq import nlargest
from itertools import islice
from math import ceil
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from shelfprice.operators.joins import lookup_join, filter_by_batch_keys
from shelfprice.sources.folders import Folder, Version, VersionedFolder

# Partition names for rows with a null partition value and for unpartitioned tables, respectively.
NULL_PARTITION = "none"
_UNPARTITIONED = ""

Part = TypeVar("Part")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).select().to(StructType.fromDDL(schema))


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as model metrics."""
    if not rows:
        return create_empty_df(spark, schema)
    return _cast_to_schema(spark.createDataFrame(pa.Table.from_pylist(rows)), schema)


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


class _Table:
    def __init__(self, folder: Folder, schema: str, file_format: str) -> None:
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def _load(self, paths: Sequence[str], schema: str, **options: str) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.load(list(paths), self.file_format, schema, **options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).option("ignoreNullFields", "false")


class VersionedTable(_Table):
    """A table with atomic commits, so readers never see a partial write.

    ``replace`` commits a full snapshot. ``upsert`` commits a patch containing only the changed
    keys, so its cost scales with the size of the change rather than the table.

    ``part`` is a SQL expression that partitions the table, for example by date or store bucket.
    It must be derived from the key and is fixed by the last full snapshot. Reads by key prune
    other partitions. A partition is compacted once it has ``max_patches`` patches. Only a few
    are compacted after each upsert, so no single upsert rewrites the whole table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str] = (),
        part: str | None = None,
        file_format: str = "parquet",
        max_patches: int = 24,
    ) -> None:
        super().__init__(folder, schema, file_format)
        self.key = list(key)
        self.max_patches = max_patches
        self._part = part
        self._versions = VersionedFolder(folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.newest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the writer-supplied metadata for the latest snapshot."""
        return self._contents().notes

    def part(self) -> Column:
        """Return an expression for each row's partition name."""
        return self._contents().part_name()

    def parts_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        return [name for (name,) in df.select(self.part()).distinct().collect()]

    def missing_parts(self, partitions: Iterable[Part]) -> list[Part]:
        """Return the given partitions that were never written. Empty ones count as written."""
        existing = self._contents().files
        return [partition for partition in partitions if str(partition) not in existing]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest committed version, optionally filtered to the keys in ``keys``."""
        manifest = self._contents()
        can_prune = keys is not None and manifest.part and manifest.files
        return self._read(
            manifest, self.parts_in(keys) if can_prune else manifest.files, keys
        )

    def read_parts(self, partitions: Iterable[object]) -> DataFrame:
        """Read only the given partitions."""
        return self._read(self._contents(), map(str, partitions))

    def replace(
        self, df: DataFrame, keep: Column | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``df`` plus existing rows matching ``keep``, and return it."""
        df = _cast_to_schema(df, self.schema)
        if keep is not None:
            df = df.unionByName(self.read().filter(keep))
        return self._publish(df, _Manifest(self._part, {}, notes))

    def replace_parts(
        self, df: DataFrame, partitions: Iterable[object] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in ``df``. Store any other ``partitions`` as empty."""
        manifest = self._contents()
        retained_files = manifest.files | {
            str(partition): [] for partition in partitions
        }
        base_manifest = _Manifest(manifest.part, retained_files, manifest.notes | notes)
        self._publish(_cast_to_schema(df, self.schema), base_manifest)

    def upsert(self, df: DataFrame, delete_keys: DataFrame | None = None) -> DataFrame:
        """Replace all rows for the keys in ``df`` and return the new rows read from storage.

        A key may have multiple rows. Existing rows for ``delete_keys`` are also deleted, even
        if ``df`` has no replacements for them.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by")
        manifest = self._contents()
        patch = _cast_to_schema(df, self.schema)
        if not manifest.files:
            return self._publish(patch, manifest)
        if delete_keys is not None:
            tombstones = (
                delete_keys.select(*self.key)
                .distinct()
                .withColumn("_cleared", lit(True))
            )
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        written = self._publish(patch, manifest, is_patch=True)
        self._fold_some()
        return written

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert rows whose key does not exist yet and return them read from storage."""
        return self.upsert(
            lookup_join(df, self.read(df).select(*self.key), self.key, "left_anti")
        )

    def superseded(self) -> list[str]:
        """List the version folders that new readers no longer need, for retention policies."""
        referenced = set().union(*self._contents().files.values())
        older_versions = islice(self._versions.newest_first(), 1, None)
        return [
            version.path for version in older_versions if version.name not in referenced
        ]

    def _contents(self) -> _Manifest:
        latest = self._versions.newest()
        return _Manifest(**latest.notes) if latest else _Manifest(self._part, {}, {})

    def _publish(
        self, df: DataFrame, manifest: _Manifest, is_patch: bool = False
    ) -> DataFrame:
        """Commit ``df`` on top of ``manifest`` and return the new rows read from storage."""
        written_partitions = []

        def write_version(new_version: Version) -> None:
            output = (
                df.withColumn("_patch", lit(new_version.number)) if is_patch else df
            )
            if manifest.part:
                writer = self._writer(output.withColumn("part", manifest.part_name()))
                writer.save(new_version.path, partitionBy="part")
                folders = (self.folder / new_version.name).names_descending("part=*")
                written_partitions.extend(
                    name.removeprefix("part=") for name in folders
                )
            else:
                self._writer(output).save(new_version.path)
                written_partitions.append(_UNPARTITIONED)
            base_files = manifest.files if is_patch else {}
            updated_files = {
                name: [*base_files.get(name, []), new_version.name]
                for name in written_partitions
            }
            new_version.notes.update(
                manifest._replace(files=manifest.files | updated_files)._asdict()
            )

        version = self._versions.publish(write_version)
        return _drop_patch_metadata(
            self._load_files({name: [version.name] for name in written_partitions})
        )

    def _fold_some(self) -> None:
        """Compact just enough of the most patched partitions to keep pace with new patches."""
        files = self._contents().files
        candidates = [name for name in files if len(files[name]) > self.max_patches]
        limit = ceil(len(files) / self.max_patches)
        if partitions := nlargest(limit, candidates, key=lambda name: len(files[name])):
            self.replace_parts(
                self.read_parts(partitions).hint("rebalance"), partitions
            )

    def _read(
        self,
        manifest: _Manifest,
        partitions: Iterable[str],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        files = {name: manifest.files.get(name, []) for name in partitions}
        df = self._load_files(files)
        if keys is not None:
            df = filter_by_batch_keys(df, keys, self.key)
        if patches := {
            name: versions[1:] for name, versions in files.items() if versions[1:]
        }:
            patches_by_key = self._load_files(patches).groupBy(*self.key)
            df = lookup_join(
                df, patches_by_key.agg(F.max("_patch").alias("_last")), self.key
            )
            df = df.filter("_last IS NULL OR _last = _patch").drop("_last")
        return _drop_patch_metadata(df)

    def _load_files(self, files: Mapping[str, Sequence[str]]) -> DataFrame:
        """Load the files with their ``_patch`` number, which is null for snapshot rows."""
        paths = [
            (
                self.folder
                / (version if name == _UNPARTITIONED else f"{version}/part={name}")
            ).path
            for name, versions in files.items()
            for version in versions
        ]
        return self._load(paths, f"{self.schema}, _patch int, _cleared boolean")


class _Manifest(NamedTuple):
    """Table metadata mapping each partition to the versions that hold its rows, oldest first."""

    part: str | None
    files: dict[str, list[str]]
    notes: dict[str, Any]

    def part_name(self) -> Column:
        name = expr(self.part).cast("string") if self.part else lit(_UNPARTITIONED)
        return coalesce(name, lit(NULL_PARTITION))


def _drop_patch_metadata(df: DataFrame) -> DataFrame:
    return df.filter(col("_cleared").isNull()).drop("_patch", "_cleared")


class DatePartitionedTable(_Table):
    """A table partitioned by date and ``then_by``. It is append-only, so it can be streamed."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        date_column: str,
        file_format: str = "parquet",
        then_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, schema, file_format)
        self.date_column = date_column
        self._partition_by = [date_column, *then_by]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing files in other partitions."""
        folders = [self.folder] if dates is None else map(self._partition, dates)
        paths = [folder.path for folder in folders if folder.exists()]
        return _cast_to_schema(
            self._load(paths, self.schema, basePath=self.folder.path), self.schema
        )

    def dates_in(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in ``df``."""
        return [day for (day,) in df.select(self.date_column).distinct().collect()]

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``df``."""
        return self.read(self.dates_in(df) if self.folder.exists() else ())

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication. The caller must ensure they are new."""
        # Rebalancing avoids small files for low-volume dates and splits large dates across tasks.
        writer = self._writer(
            _cast_to_schema(df, self.schema).hint("rebalance", *self._partition_by)
        )
        writer.save(self.folder.path, mode="append", partitionBy=self._partition_by)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append rows whose key does not exist yet. A key must always map to the same date."""
        existing = filter_by_batch_keys(self.read_dates_of(df), df, [key])
        self.append(df.join(existing, key, "left_anti"))

    def _partition(self, day: date) -> Folder:
        return self.folder / f"{self.date_column}={day}"
