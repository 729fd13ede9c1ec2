"""Table maintenance operations that run outside the regular loads."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierhouse.jobs.builds import Insert, SqlQuery
from tierhouse.jobs.changes import Delete, Update
from tierhouse.operators.merge import flag_deleted
from tierhouse.operators.rows import DELETED, PERIOD, union_by_name
from tierhouse.plans.model import RECORD_KEY
from tierhouse.queries.common import RUN_PERIOD, create_warehouse, overwrite_table

log = logging.getLogger(__name__)

JOB_STATUS_QUERY = Path(__file__).with_name("job_status_counts.sql")

OBSOLETE_SITE_CONDITION = (
    "edition = 0 OR modify_time < TIMESTAMP_NTZ '2018-07-01 00:00:00'"
)
STALE_JOB_CONDITION = (
    "status IN (0, 1, 2) AND modify_time < TIMESTAMP_NTZ '2019-01-01 00:00:00'"
)
WITHDRAWAL_ASSIGNMENTS = {
    "status": "4",
    "modify_time": "TIMESTAMP_NTZ '2019-03-13 00:00:00'",
}


def append_period_undo(
    spark: SparkSession, data_dir: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Roll back one period of the order attribute log, leaving other periods' files untouched."""
    warehouse = create_warehouse(spark, data_dir)
    table = warehouse.partitioned("dwd.order_attr").load(
        warehouse.read("input.order_attr")
    )
    table.clear([period])
    return table.read()


def table_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the site table with the union of live and deleted sites."""
    warehouse = create_warehouse(spark, data_dir)
    sites = warehouse.read("input.site")
    table = warehouse.versioned("dwd.all_sites").replace(sites)
    all_sites = union_by_name(sites, warehouse.read("input.site_del"))
    return table.replace(
        all_sites.select(*all_sites.drop(PERIOD, DELETED).columns, PERIOD, DELETED)
    ).read()


def table_delete_where(
    spark: SparkSession, data_dir: str, condition: str = OBSOLETE_SITE_CONDITION
) -> DataFrame:
    """Delete sites matching `condition`. By default, delete basic-edition sites and stale sites."""
    warehouse = create_warehouse(spark, data_dir)
    overwrite_table(warehouse, "dwd.site", warehouse.read("input.site"))
    return Delete("dwd.site", condition).run(warehouse, RUN_PERIOD)


def table_update_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = STALE_JOB_CONDITION,
    assignments: Mapping[str, str] = WITHDRAWAL_ASSIGNMENTS,
) -> DataFrame:
    """Update work jobs matching `condition`. By default, withdraw open jobs last modified before 2019."""
    warehouse = create_warehouse(spark, data_dir)
    overwrite_table(warehouse, "dwd.work_job", warehouse.read("input.work_job"))
    return Update("dwd.work_job", condition, assignments).run(warehouse, RUN_PERIOD)


def flag_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete work jobs that were deleted in the source at or after their last modification."""
    warehouse = create_warehouse(spark, data_dir)
    deletions = warehouse.read("input.work_job_del")
    table = warehouse.versioned("dwd.work_job").replace(
        warehouse.read("input.work_job")
    )
    return table.update(
        lambda jobs: flag_deleted(
            jobs, deletions, RECORD_KEY, "modify_time", "del_time"
        )
    ).read()


def period_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parameterized job status count query for two tables and two periods, inserting into one table."""
    warehouse = create_warehouse(spark, data_dir)
    for table in ("work_job", "work_job_del"):
        query = SqlQuery(
            JOB_STATUS_QUERY,
            tables={"jobs": f"input.{table}"},
            parameters={"table_name": table},
        )
        job = Insert(query, "mart.job_status", part=table + " ${period}")
        for period in ("20190228", RUN_PERIOD):
            job.run(warehouse, period)
    return warehouse.read("mart.job_status")


def log_file_compaction(
    spark: SparkSession, data_dir: str, first_open_month: str = "201903"
) -> DataFrame:
    """Partition the decommission log by period, compact closed months, and return rows with their storage partition."""
    warehouse = create_warehouse(spark, data_dir)
    table = warehouse.partitioned("dwd.biz_order_his").load(
        warehouse.read("input.biz_order_his")
    )
    report = table.compact(first_open_month)
    log.info(
        "compaction left %d of %d data files", report.files_after, report.files_before
    )
    return table.read_with_units()
