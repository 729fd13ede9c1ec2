"""Near-real-time loads, driven by replaying stored tables and files as micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.rows import PERIOD, mark_not_deleted
from tierhouse.plans import running
from tierhouse.plans.dimension import get_latest_work_jobs, get_business_work_jobs
from tierhouse.plans.model import (
    BUSINESS_KEY,
    DELETION_FEED,
    ORDER_TRACKED_COLUMNS,
    RECORD_KEY,
)
from tierhouse.plans.orders import ACTIVITY_TIMES, with_city, with_price
from tierhouse.queries.common import create_warehouse, restore_drop_folder
from tierhouse.sources.files import Folder
from tierhouse.streaming.fold import IncrementalTable
from tierhouse.streaming.loads import (
    StreamedHistory,
    append_ready_files,
    append_rows,
    keyed_table,
)
from tierhouse.streaming.replay import simulate_file_arrivals, replay_as_streams

# Number of previous table versions to retain. Each micro-batch creates a new version.
BACKUPS = 1


def stream_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each decommission file exactly once, as soon as both it and its check file have arrived."""
    warehouse = create_warehouse(spark, data_dir)
    inbox = Folder(spark, warehouse.path("files.inbox"))
    table = warehouse.partitioned("dwd.biz_order_his")
    for _ in simulate_file_arrivals(
        Folder(spark, restore_drop_folder(warehouse, DELETION_FEED)), inbox
    ):
        append_ready_files(DELETION_FEED, inbox, table)
    return table.read()


def stream_keyed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed orders into the detail table, handling out-of-order micro-batches."""
    warehouse = create_warehouse(spark, data_dir)
    table = keyed_table(warehouse.versioned("dwd.biz_order", BACKUPS), RECORD_KEY)
    replay_as_streams(
        lambda orders: table.follow(mark_not_deleted(orders)),
        warehouse.read("input.biz_order_ods"),
    )
    return warehouse.read("dwd.biz_order")


def stream_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed orders with city and price from the static lookup tables and append them to a table."""
    warehouse = create_warehouse(spark, data_dir)
    city = warehouse.read("input.city")
    item_price = warehouse.read("input.item_price")
    output_path = warehouse.path("dwd.enriched_orders")

    def enrich(orders: DataFrame) -> DataFrame:
        return with_price(with_city(orders, city), item_price).select(
            "id", "buid", PERIOD, "city_name", "order_price"
        )

    columns = ("id", "buid", PERIOD, "area_code", "sale_item_code", "order_price")
    source = warehouse.read("input.biz_order_ods").select(*columns)
    replay_as_streams(lambda orders: append_rows(enrich(orders), output_path), source)
    return spark.read.schema(enrich(source).schema).parquet(output_path)


def stream_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily order changes mart, counting late-arriving rows by event date."""
    warehouse = create_warehouse(spark, data_dir)
    mart = IncrementalTable(
        warehouse.versioned("mart.order_changes", BACKUPS),
        running.CHANGE_KEYS,
        running.aggregate_changes,
    )
    source = warehouse.read("input.biz_order_ods").select(
        "id", PERIOD, "update_time", "area_code", "order_price"
    )
    replay_as_streams(
        lambda orders: mart.follow(running.extract_order_changes(orders)), source
    )
    return warehouse.read("mart.order_changes")


def stream_latest_work_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest work job per business from the live and deleted job streams."""
    warehouse = create_warehouse(spark, data_dir)
    table = IncrementalTable(
        warehouse.versioned("dwd.latest_work_job", BACKUPS),
        BUSINESS_KEY,
        get_latest_work_jobs,
    )
    sources = warehouse.read("input.work_job"), warehouse.read("input.work_job_del")
    replay_as_streams(
        lambda jobs, deleted_jobs: table.follow(
            get_business_work_jobs(jobs, deleted_jobs)
        ),
        *sources,
    )
    return warehouse.read("dwd.latest_work_job")


def stream_business_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each business is live using the order and decommission streams."""
    warehouse = create_warehouse(spark, data_dir)
    table = IncrementalTable(
        warehouse.versioned("dwd.business_liveness", BACKUPS),
        BUSINESS_KEY,
        running.aggregate_events,
    )
    order_source = warehouse.read("input.biz_order_ods").select(
        "buid", "edition", *ACTIVITY_TIMES
    )
    sources = order_source, warehouse.read("input.biz_order_his")
    replay_as_streams(
        lambda orders, deletions: table.follow(
            running.extract_business_events(orders, deletions)
        ),
        *sources,
    )
    return running.compute_live_status(warehouse.read("dwd.business_liveness"))


def stream_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the order status and price history, correcting it when a period arrives late."""
    warehouse = create_warehouse(spark, data_dir)
    tables = warehouse.versioned("dim.order_history", BACKUPS), warehouse.versioned(
        "dim.order_states", BACKUPS
    )
    history = StreamedHistory(*tables, RECORD_KEY, "update_time", ORDER_TRACKED_COLUMNS)
    replay_as_streams(
        history.follow,
        warehouse.read("input.biz_order_ods").select(
            "id", PERIOD, "update_time", *ORDER_TRACKED_COLUMNS
        ),
    )
    return warehouse.read("dim.order_history")
