"""Shared helpers for the runnable jobs: the default run period and isolated warehouse setup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.rows import before_period, scan_period, mark_not_deleted
from tierhouse.plans.dimension import LookupTables
from tierhouse.plans.model import RECORD_KEY, open_tables
from tierhouse.plans.orders import get_latest_live_orders_from_increments
from tierhouse.sources.archive import feed_files_filter, restore_files
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.feeds import Feed
from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import scratch_folder
from tierhouse.sources.warehouse import ParquetTables, Warehouse

RUN_PERIOD = "20190313"

# The drop folders: one for deliveries, one for later corrections.
INBOX = "inbox"
RESEND = "resend"


def create_warehouse(
    spark: SparkSession, folder: str, schema_prefix: str | None = None
) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, with the tables in `folder` as its `input` layer."""
    return Warehouse(
        spark, scratch_folder(spark), open_tables(spark, folder), schema_prefix
    )


def overwrite_table(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a table with `rows` and read it back."""
    return warehouse.versioned(name).replace(rows).read()


def seed_orders_before(warehouse: Warehouse, name: str, period: str) -> None:
    """Seed the bucketed order detail table with the result of merging all periods before `period`."""
    prior_orders = before_period(warehouse.read("input.biz_order_ods"), period)
    BucketedTableWriter(warehouse.versioned(name), RECORD_KEY).merge_newest(
        mark_not_deleted(prior_orders)
    )


def write_period(warehouse: Warehouse, name: str, rows: DataFrame, period: str) -> None:
    """Overwrite a raw table's partition for `period` with the matching records from `rows`."""
    warehouse.partitioned(name).create(rows.schema).overwrite(
        scan_period(rows, period), period
    )


def restore_drop_folder(
    warehouse: Warehouse, *feeds: Feed, drop: str = INBOX, period: str | None = None
) -> str:
    """Restore archived feed files for `period` (all periods by default) and return the drop folder path."""
    root = Folder(warehouse.spark, warehouse.path("files.restored"))
    restore_files(
        warehouse.read("input.feed_line").filter(
            feed_files_filter(feeds, drop, period)
        ),
        root,
    )
    return root / drop


def load_latest_orders(tables: ParquetTables) -> DataFrame:
    """Return the latest live order for each business across all increments."""
    return get_latest_live_orders_from_increments(
        tables["biz_order_ods"], tables["biz_order_his"]
    )


def load_lookup_tables(tables: ParquetTables) -> LookupTables:
    """Load the lookup tables used to enrich orders for the business dimension."""
    return LookupTables(*(tables[name] for name in LookupTables._fields))
