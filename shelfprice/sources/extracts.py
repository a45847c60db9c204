"""Load ERP feeds into bronze tables, partitioned by batch date or ingestion date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64

from shelfprice.functions.dates import start_of_day
from shelfprice.sources.inputs import prepare_bronze_rows
from shelfprice.sources.schemas import PRICE_CONDITIONS, PRICE_EXTRACT_COLUMNS
from shelfprice.sources.tables import NULL_PARTITION, VersionedTable
from shelfprice.sources.warehouse import Warehouse


def load_price_extracts(
    warehouse: Warehouse,
    extracts_dir: str,
    batch_dates: Sequence[str] | None = None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Load the nightly extracts for ``batch_dates`` (default: all); return the full bronze table.

    Each batch is read from a ``batch_date=<date>`` subfolder and overwrites only its own
    partition, so reloading it never creates duplicates. The replaced partition is archived in
    ``bronze/price_loads/<load>/superseded``. The load does not require a shuffle.
    """
    target_dir = warehouse.bronze.location(PRICE_CONDITIONS)
    if (target_dir / "_spark_metadata").exists():
        raise ValueError(
            f"{target_dir.path} is kept by the delta load and can't be loaded by night"
        )
    extracts = warehouse.spark.read.load(
        str(extracts_dir),
        source_format,
        f"{PRICE_EXTRACT_COLUMNS}, batch_date string",
        mode="FAILFAST",
        **options,
    )
    if batch_dates is not None:
        extracts = extracts.filter(col("batch_date").isin(list(batch_dates)))
    staging_dir = warehouse.bronze.folder / "price_loads" / uuid4().hex
    prepare_bronze_rows(extracts, PRICE_CONDITIONS).write.parquet(
        staging_dir.path, partitionBy="batch_date"
    )
    target_dir.create()
    for partition in staging_dir.names_descending("batch_date=*"):
        if (target_dir / partition).exists():
            (staging_dir / "superseded").create()
            (target_dir / partition).move_to(staging_dir / "superseded" / partition)
        (staging_dir / partition).move_to(target_dir / partition)
    # Partition paths don't distinguish empty strings from nulls, and batch_date is never null.
    return warehouse.bronze.read(PRICE_CONDITIONS).fillna({"batch_date": ""})


def mirror_feed(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Sync a ``feed_snapshot`` with the feed, rewriting only changed ingestion date partitions.

    Partitions are compared by row count and the sum of their row hashes.
    """
    row_hash = xxhash64(*feed.columns, *map(isnull, feed.columns)).cast("decimal(20,0)")
    checksum = concat_ws(" ", count("*"), F.sum(row_hash))
    new_checksums = dict(feed.groupBy(table.part()).agg(checksum).collect())
    old_checksums = table.notes().get("checksums", {})
    if changed := sorted(
        day
        for day in new_checksums | old_checksums
        if new_checksums.get(day) != old_checksums.get(day)
    ):
        rows = feed.filter(table.part().isin(changed))
        if NULL_PARTITION not in changed:
            # This predicate can be pushed down, so the scan skips files from earlier dates.
            rows = rows.filter(
                col("ingest_ts") >= start_of_day(date.fromisoformat(changed[0]))
            )
        table.replace_parts(rows, changed, checksums=new_checksums)
    return table.read()
