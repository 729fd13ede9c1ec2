"""Run batches, mostly those defined in `plans/batches.toml`, on a warehouse seeded with the input detail tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.periods import Grain
from tierhouse.jobs.batch import Batch, BatchState, Status, Step, advance_batch
from tierhouse.jobs.loads import Land, Merge, Repair
from tierhouse.jobs.settings import run_batch
from tierhouse.operators.audit import count_rows_by_period
from tierhouse.operators.rows import union_with_label, union_by_name
from tierhouse.plans.builders import BATCH_SETTINGS
from tierhouse.plans.dimension import build_business_dimension
from tierhouse.plans.model import (
    ATTRIBUTE_FEED,
    DELETION_FEED,
    FEEDS,
    INDUSTRY_FEED,
    RECORD_KEY,
    WORK_JOB_FEED,
)
from tierhouse.queries.common import (
    RESEND,
    RUN_PERIOD,
    load_latest_orders,
    load_lookup_tables,
    create_warehouse,
    restore_drop_folder,
    overwrite_table,
    seed_orders_before,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.tables import Version, empty_dataframe
from tierhouse.sources.warehouse import Warehouse

LOADING_BATCHES = ("daily", "monthly", "near_real_time")


def _run_batch(
    warehouse: Warehouse, batch_id: str, inbox: str, period: str | None = None
) -> None:
    """Run a batch until it completes or has to wait. Raises RuntimeError if a job fails."""
    if (
        run_batch(warehouse, BATCH_SETTINGS, batch_id, {"inbox": inbox}, period)
        is Status.FAILED
    ):
        raise RuntimeError(
            f"a job of batch {batch_id} failed; its error has been logged"
        )


def run_daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily work jobs and attributes until a delivery is missing. Returns each job's status."""
    warehouse = create_warehouse(spark, folder)
    overwrite_table(warehouse, "dwd.work_job", warehouse.read("input.work_job"))
    warehouse.partitioned("dwd.order_attr").load(warehouse.read("input.order_attr"))
    _run_batch(
        warehouse,
        "daily",
        restore_drop_folder(warehouse, WORK_JOB_FEED, ATTRIBUTE_FEED),
    )
    return BatchState(warehouse, "daily").statuses().drop("attempt")


def run_monthly_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge monthly industry classifications until a delivery is missing. Returns the merged table."""
    warehouse = create_warehouse(spark, folder)
    overwrite_table(warehouse, "dwd.industry", warehouse.read("input.industry"))
    _run_batch(warehouse, "monthly", restore_drop_folder(warehouse, INDUSTRY_FEED))
    return warehouse.read("dwd.industry")


def run_near_real_time_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the wall-clock-driven batch that appends all ready decommissioning files. Returns row counts per file."""
    warehouse = create_warehouse(spark, folder)
    _run_batch(
        warehouse, "near_real_time", restore_drop_folder(warehouse, DELETION_FEED)
    )
    return count_rows_by_period(warehouse.read("dwd.biz_order_his"))


def run_dependent_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three loading batches, with the dimension batch, which waits on them, run both before and after.

    Returns the dimension for the last day built, with that day as `run_period`, or an empty DataFrame if none was.
    """
    warehouse = create_warehouse(spark, folder)
    inbox = init_detail_layer(warehouse)
    _run_batch(warehouse, "dimension", inbox)
    run_concurrently(
        spark,
        [
            partial(_run_batch, warehouse, batch_id, inbox)
            for batch_id in LOADING_BATCHES
        ],
    )
    _run_batch(warehouse, "dimension", inbox)

    staging_table = warehouse.versioned("staging.business")
    if staging_table.exists():
        return union_with_label(
            "run_period", {staging_table.current().label: staging_table.read()}
        )
    dimension_df = build_business_dimension(
        load_latest_orders(warehouse.inputs), load_lookup_tables(warehouse.inputs)
    )
    return union_with_label(
        "run_period", {"": empty_dataframe(spark, dimension_df.schema)}
    )


def init_detail_layer(warehouse: Warehouse) -> str:
    """Seed the detail tables for `LOADING_BATCHES` and return the inbox folder containing their feeds."""
    keyed_loads = [
        partial(overwrite_table, warehouse, f"dwd.{name}", warehouse.inputs[name])
        for name in ("work_job", "industry")
    ]
    partitioned_loads = [
        partial(warehouse.partitioned(f"dwd.{name}").load, warehouse.inputs[name])
        for name in ("biz_order_his", "order_attr")
    ]
    *_, inbox = run_concurrently(
        warehouse.spark,
        [
            *partitioned_loads,
            *keyed_loads,
            partial(restore_drop_folder, warehouse, *FEEDS.values()),
        ],
    )
    return inbox


def _merge_work_job_days(
    warehouse: Warehouse, land_job: Land, merge_job: Merge
) -> None:
    """Land and merge work jobs, resuming from the batch's saved state, until a daily delivery is missing."""
    batch = Batch(
        "work_jobs",
        Grain.DAY,
        RUN_PERIOD,
        {"land": Step(land_job), "merge": Step(merge_job, after=["land"])},
    )
    if advance_batch(batch, warehouse) is Status.FAILED:
        raise RuntimeError("loading the work jobs failed; the error has been logged")


def detail_repair_after_resend(spark: SparkSession, folder: str) -> DataFrame:
    """Merge work jobs until a day is missing, then repair the table from the resent files and resume merging."""
    warehouse = create_warehouse(spark, folder)
    merge_job = Merge("ods.work_job", "dwd.work_job", RECORD_KEY)
    overwrite_table(warehouse, merge_job.target, warehouse.read("input.work_job"))
    land_job = Land(
        WORK_JOB_FEED, restore_drop_folder(warehouse, WORK_JOB_FEED), merge_job.source
    )
    _merge_work_job_days(warehouse, land_job, merge_job)

    resend_folder = restore_drop_folder(warehouse, WORK_JOB_FEED, drop=RESEND)
    Repair(
        WORK_JOB_FEED, resend_folder, merge_job.source, merge_job.target, RECORD_KEY
    ).run(warehouse, RUN_PERIOD)
    _merge_work_job_days(
        warehouse, replace(land_job, corrections=resend_folder), merge_job
    )
    return warehouse.read(merge_job.target)


def table_backup_retention(
    spark: SparkSession, folder: str, backups: int = 1
) -> DataFrame:
    """Merge daily work jobs, retaining `backups` previous versions. Returns the rows of every stored version."""
    warehouse = create_warehouse(spark, folder)
    merge_job = Merge("ods.work_job", "dwd.work_job", RECORD_KEY, backups=backups)
    table = warehouse.versioned(merge_job.target).replace(
        warehouse.read("input.work_job")
    )
    _merge_work_job_days(
        warehouse,
        Land(
            WORK_JOB_FEED,
            restore_drop_folder(warehouse, WORK_JOB_FEED),
            merge_job.source,
        ),
        merge_job,
    )

    def read_version(versions_back: int, version: Version) -> DataFrame:
        merged_through = F.lit(version.label).cast("string")
        return table.read(version).select(
            F.lit(versions_back).alias("versions_back"),
            merged_through.alias("merged_through"),
            "*",
        )

    return union_by_name(
        *(
            read_version(versions_back, version)
            for versions_back, version in enumerate(table.lineage())
            if table.is_stored(version)
        )
    )


def warehouse_period_run(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Process one period end to end: feed files, detail tables, dimension, history and mart.

    Returns the product mix mart: dimension row and business counts per city, package, product and work-job status.
    """
    warehouse = create_warehouse(spark, folder)
    _run_batch(warehouse, "all_layers", init_all_layers(warehouse, period), period)
    return warehouse.read("mart.product_mix")


def init_all_layers(warehouse: Warehouse, period: str) -> str:
    """Seed the tables the `all_layers` batch needs for `period` and return the inbox folder containing its feeds."""
    steps = [
        partial(seed_orders_before, warehouse, "dwd.biz_order", period),
        partial(
            overwrite_table, warehouse, "dwd.work_job", warehouse.read("input.work_job")
        ),
        partial(
            overwrite_table, warehouse, "dim.biz_info", warehouse.read("input.biz_info")
        ),
        partial(
            warehouse.partitioned("dwd.order_attr").load,
            warehouse.read("input.order_attr"),
        ),
        partial(
            restore_drop_folder, warehouse, WORK_JOB_FEED, ATTRIBUTE_FEED, period=period
        ),
    ]
    *_, inbox = run_concurrently(warehouse.spark, steps)
    return inbox
