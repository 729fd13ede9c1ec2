"""Load the detail layer by keyed merge (upsert) or by append."""

from __future__ import annotations

import uuid
from functools import partial
from itertools import product, starmap
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.periods import Grain
from tierhouse.jobs.loads import Append, Land, Merge
from tierhouse.operators.audit import diff_row_counts
from tierhouse.operators.rows import (
    PERIOD,
    before_period,
    union_with_label,
    mark_not_deleted,
    union_by_name,
)
from tierhouse.plans.model import ATTRIBUTE_FEED, FEEDS, RECORD_KEY, WORK_JOB_FEED
from tierhouse.plans.orders import get_current_orders
from tierhouse.queries.common import (
    RUN_PERIOD,
    create_warehouse,
    restore_drop_folder,
    overwrite_table,
    seed_orders_before,
    write_period,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.scratch import materialize
from tierhouse.sources.warehouse import Warehouse

WORK_JOB_MERGE = Merge("ods.work_job", "dwd.work_job", RECORD_KEY)


def detail_merge_by_key(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Upsert one period of orders by id into a detail table seeded from the earlier periods."""
    warehouse = create_warehouse(spark, folder)
    overwrite_table(
        warehouse,
        "dwd.biz_order",
        get_current_orders(
            before_period(warehouse.read("input.biz_order_ods"), period)
        ),
    )
    return Merge("input.biz_order_ods", "dwd.biz_order", RECORD_KEY).run(
        warehouse, period
    )


def detail_merge_bucketed(
    spark: SparkSession, folder: str, start_period: str = RUN_PERIOD
) -> DataFrame:
    """Merge orders one period at a time from `start_period`. Each merge shuffles only the incoming period."""
    warehouse = create_warehouse(spark, folder)
    orders = warehouse.read("input.biz_order_ods")
    job = Merge("ods.biz_order", "dwd.biz_order", RECORD_KEY, backups=1)
    seed_orders_before(warehouse, job.target, start_period)
    for period in (
        warehouse.partitioned(job.source)
        .load(orders.filter(orders[PERIOD] >= start_period))
        .periods()
    ):
        job.run(warehouse, period)
    return warehouse.read(job.target)


def detail_append_no_key(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Append one period from a period-suffixed raw table to the order log, running twice to show idempotency."""
    warehouse = create_warehouse(spark, folder)
    orders = warehouse.read("input.biz_order_ods")
    seed_target = partial(
        warehouse.partitioned("dwd.biz_order_log").load,
        mark_not_deleted(before_period(orders, period)),
    )
    run_concurrently(
        spark,
        [
            seed_target,
            partial(write_period, warehouse, f"ods.biz_order_{period}", orders, period),
        ],
    )

    job = Append("ods.biz_order_${period}", "dwd.biz_order_log")
    job.run(warehouse, period)
    return job.run(warehouse, period)


def merge_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the order detail table from all raw periods in one pass, instead of one merge per period."""
    warehouse = create_warehouse(spark, folder)
    return overwrite_table(
        warehouse,
        "dwd.biz_order",
        get_current_orders(warehouse.read("input.biz_order_ods")),
    )


def merge_replay_old_period(
    spark: SparkSession, folder: str, period: str = "20190206"
) -> DataFrame:
    """Replay an old period into an up-to-date table. Merges are last-write-wins, so its orders revert to old values."""
    warehouse = create_warehouse(spark, folder)
    orders = warehouse.read("input.biz_order_ods").select(
        "id", "buid", "order_price", "status", "update_time", PERIOD
    )
    overwrite_table(warehouse, "dwd.order_status", get_current_orders(orders))
    write_period(warehouse, "ods.order_status", orders, period)
    return Merge("ods.order_status", "dwd.order_status", RECORD_KEY).run(
        warehouse, period
    )


def _land(warehouse: Warehouse, table: str, period: str) -> None:
    """Land one period of the feed named `table` in its raw table, if it was delivered."""
    inbox = restore_drop_folder(warehouse, FEEDS[table], period=period)
    Land(FEEDS[table], inbox, f"ods.{table}", optional=True).run(warehouse, period)


def _land_and_merge(
    warehouse: Warehouse, table: str, merge_job: Merge, period: str
) -> DataFrame:
    """Land a period's feed file in the raw layer and merge it into a target seeded from `input.<table>`."""
    seed_target = partial(
        overwrite_table, warehouse, merge_job.target, warehouse.read(f"input.{table}")
    )
    run_concurrently(
        warehouse.spark, [seed_target, partial(_land, warehouse, table, period)]
    )
    return merge_job.run(warehouse, period)


def feed_to_keyed_detail(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Land a period's work-job file and upsert it by id. An incomplete delivery leaves the table unchanged."""
    return _land_and_merge(
        create_warehouse(spark, folder), "work_job", WORK_JOB_MERGE, period
    )


def merge_change_feed(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Return the work-job rows added or removed by a period's merge, with their counts before and after."""
    warehouse = create_warehouse(spark, folder)
    merged_df = _land_and_merge(warehouse, "work_job", WORK_JOB_MERGE, period)
    table = warehouse.versioned(WORK_JOB_MERGE.target)
    return diff_row_counts(
        table.read(table.before(period)), merged_df, "copies_before", "copies_after"
    )


def merge_undo_by_restore(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Merge the work-job files for `period` and the next, then roll back the second merge without copying data."""
    warehouse = create_warehouse(spark, folder)
    _land_and_merge(warehouse, "work_job", WORK_JOB_MERGE, period)

    next_period = Grain.DAY.after(period)
    _land(warehouse, "work_job", next_period)
    WORK_JOB_MERGE.run(warehouse, next_period)

    table = warehouse.versioned(WORK_JOB_MERGE.target)
    table.restore(table.before(next_period).number)
    return table.read()


def merge_on_composite_key(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Merge a period's attribute file on work order and attribute name, replacing all rows with a matching key."""
    merge_job = Merge("ods.order_attr", "dwd.order_attr", keys=["order_id", "attr_key"])
    return _land_and_merge(
        create_warehouse(spark, folder), "order_attr", merge_job, period
    )


def merge_on_condition(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Merge a period's work jobs, replacing jobs of the same business with an equal or earlier `modify_time`.

    The merge key is `buid` with surrounding spaces trimmed and ASCII letters uppercased.
    """
    merge_job = Merge(
        "ods.work_job",
        "dwd.work_job",
        keys=[
            f"nullif(translate(trim(buid), '{ascii_lowercase}', '{ascii_uppercase}'), '')"
        ],
        condition="a.modify_time <= b.modify_time",
        greatest="modify_time",
    )
    return _land_and_merge(
        create_warehouse(spark, folder), "work_job", merge_job, period
    )


def feed_to_keyless_detail(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Land and append a period's attribute file, overwriting any rows an interrupted load left for that period."""
    warehouse = create_warehouse(spark, folder)
    seed_target = partial(
        warehouse.partitioned("dwd.order_attr").load, warehouse.read("input.order_attr")
    )
    run_concurrently(
        spark, [seed_target, partial(_land, warehouse, "order_attr", period)]
    )
    return Append("ods.order_attr", "dwd.order_attr").run(warehouse, period)


def catalog_load_and_query(
    spark: SparkSession,
    folder: str,
    start_period: str = RUN_PERIOD,
    schema_prefix: str | None = None,
) -> DataFrame:
    """Load two days of work jobs and attributes into catalog tables, querying them by name in SQL after each day.

    Returns each table's row count, distinct id count and latest timestamp per period, as of each load. The schemas
    are `<prefix>ods` and `<prefix>dwd`; a unique prefix is generated by default.
    """
    warehouse = create_warehouse(
        spark,
        folder,
        f"run_{uuid.uuid4().hex}_" if schema_prefix is None else schema_prefix,
    )
    overwrite_table(warehouse, "dwd.work_job", warehouse.read("input.work_job"))
    warehouse.partitioned("dwd.order_attr").load(warehouse.read("input.order_attr"))
    inbox = restore_drop_folder(warehouse, WORK_JOB_FEED, ATTRIBUTE_FEED)
    timestamp_columns = {"work_job": "modify_time", "order_attr": "create_time"}
    landing_jobs = [
        Land(FEEDS[table], inbox, f"ods.{table}", optional=True)
        for table in timestamp_columns
    ]

    def query_table_stats(layer: str, table: str) -> DataFrame:
        return spark.sql(
            """SELECT :layer AS layer, :table AS table_name, etl_time, count(*) AS row_count,
                      count(DISTINCT id) AS id_count, max(IDENTIFIER(:time)) AS latest_time
               FROM IDENTIFIER(:prefix || :layer || '.' || :table) GROUP BY etl_time""",
            args={
                "prefix": warehouse.schema_prefix,
                "layer": layer,
                "table": table,
                "time": timestamp_columns[table],
            },
        )

    stats_by_period = {}
    for period in (start_period, Grain.DAY.after(start_period)):
        for job in (
            *landing_jobs,
            WORK_JOB_MERGE,
            Append("ods.order_attr", "dwd.order_attr"),
        ):
            job.run(warehouse, period)
        stats_by_period[period] = materialize(
            union_by_name(
                *starmap(query_table_stats, product(("ods", "dwd"), timestamp_columns))
            )
        )
    return union_with_label("loaded_period", stats_by_period)
