"""Test the physical plan properties that the design relies on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, make_df, operators_above
from tierhouse.operators import history, joins, latest, merge
from tierhouse.operators.rows import delete_where, scan_period, union_by_name
from tierhouse.plans.dimension import build_business_dimension
from tierhouse.plans.model import open_tables
from tierhouse.queries import dimension
from tierhouse.queries.common import load_latest_orders, load_lookup_tables
from tierhouse.session import settings
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.scratch import materialize

PERIOD = "20190313"
DAY = date(2019, 3, 13)
KEY = ["key"]

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Execute the query and return the final plan chosen by adaptive query execution (AQE)."""
    df._jdf.queryExecution().toRdd().count()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and tie on all sort columns."""
    return spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 7).alias("time"),
        F.when(F.col("id") % 3 == 1, "20190311")
        .otherwise("20190312")
        .alias("etl_time"),
        F.md5(F.col("id").cast("string")).alias("payload"),
    )


def as_history(df):
    begin_date = F.date_add(F.lit(date(2019, 1, 1)), F.col("time").cast("int"))
    return df.select(
        "key",
        "payload",
        begin_date.alias(history.BEGIN),
        F.lit(history.OPEN_END).alias(history.END),
    )


OPERATORS = {
    "latest": lambda df: latest.latest(df, KEY, ["time"]),
    "current_rows": lambda df: merge.current_rows(df, KEY),
    "current_rows_at": lambda df: merge.current_rows_at(df, KEY, ["20190311", PERIOD]),
    "upsert": lambda df: merge.upsert(df, df, KEY, PERIOD),
    "upsert_on": lambda df: merge.upsert_on(
        df, df, "a.time < b.time", PERIOD, KEY, greatest="time"
    ),
    "drop_overtaken": lambda df: joins.drop_overtaken(df, "time", df, KEY, "time"),
    "with_last_time": lambda df: joins.with_last_time(df, df, KEY, "time", "last"),
    "apply_snapshot": lambda df: history.apply_snapshot(
        as_history(df), df.select("key", "payload"), KEY, DAY
    ),
    "snapshots_on": lambda df: history.snapshots_on(
        as_history(df), KEY, ["payload"], [DAY]
    ),
    "changes_between": lambda df: history.changes_between(
        as_history(df), KEY, ["payload"], date(2018, 1, 1), DAY
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_skew_join_splits_hot_key_across_tasks(spark, hot, name):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(OPERATORS[name](hot))
    assert "skew=true" in plan
    assert "Window" not in plan


def test_latest_distributes_tied_rows_across_tasks(spark, hot):
    with settings(spark, LARGE_TABLE_CONF):
        latest_df = latest.latest(hot, KEY, ["time"]).select(
            "key", "payload", F.spark_partition_id().alias("task")
        )
        rows_per_task = latest_df.toPandas().query("key == 0").task.value_counts()
    assert rows_per_task.sum() == 20_000
    assert rows_per_task.max() <= 5_000


def test_upsert_broadcasts_small_delta_without_shuffling_target(warehouse, hot):
    target_df = warehouse.versioned("dwd.things").replace(hot).read()
    plan = get_final_plan(
        merge.upsert(
            target_df, make_df(hot.schema.toDDL(), (1, 1, PERIOD, "x")), KEY, PERIOD
        )
    )
    assert re.search(r"BroadcastHashJoin.*LeftAnti", plan)
    assert "hashpartitioning(key" not in plan


def test_rollback_and_delete_do_not_shuffle(hot):
    assert "Exchange" not in get_physical_plan(
        delete_where(history.roll_back_history(as_history(hot), DAY), "key = 1")
    )


def test_scan_period_prunes_partitions(warehouse, hot):
    plan = get_physical_plan(
        scan_period(warehouse.partitioned("ods.things").load(hot).read(), PERIOD)
    )
    assert re.search(rf"PartitionFilters: \[[^\]]*etl_time#\d+ = {PERIOD}", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(attr_key,PM_HYSAAS)" in get_physical_plan(
            dimension.latest_saas_attribute(spark, sample)
        )
        assert "remark" not in get_physical_plan(
            dimension.latest_live_order(spark, sample)
        )


def test_dimension_needs_no_broadcast_and_scans_full_order_rows_once(spark, sample):
    tables = open_tables(spark, sample)
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_physical_plan(
            build_business_dimension(
                load_latest_orders(tables), load_lookup_tables(tables)
            )
        )
    assert not re.search("Broadcast|CartesianProduct|Window|Python", plan)
    assert len(re.findall(r"FileScan.*bte_custname", plan)) == 1


def test_latest_orders_shuffle_full_rows_once_before_semi_join(spark, sample):
    with settings(spark, LARGE_TABLE_CONF):
        downstream_ops = operators_above(
            get_physical_plan(load_latest_orders(open_tables(spark, sample))),
            r"FileScan.*bte_custname",
        )
    assert downstream_ops.partition("LeftSemi")[2].count("Exchange") == 1


def test_null_keys_bypass_upsert_join(spark, warehouse, hot):
    target_df = warehouse.versioned("dwd.things").replace(hot).read()
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_physical_plan(merge.upsert(target_df, hot, KEY, PERIOD))
    assert "Join" in operators_above(plan, r"IsNotNull\(key\)")
    assert not re.search("Join|Exchange", operators_above(plan, r"IsNull\(key\)"))


def test_dimension_distributes_tied_sites_of_one_business_across_tasks(spark, sample):
    tables = open_tables(spark, sample)
    orders_df = materialize(load_latest_orders(tables))
    buid = orders_df.groupBy("buid").count().where("count = 1").first().buid
    site_columns = {
        "buid": F.lit(buid),
        "edition": F.lit(1),
        "site_url": F.sha2(F.col("id").cast("string"), 256),
    }
    skewed_sites_df = union_by_name(
        tables["site"].where(F.col("buid") != buid),
        spark.range(20_000).withColumns(site_columns).drop("id"),
    )
    with settings(spark, LARGE_TABLE_CONF):
        dimension_df = build_business_dimension(
            orders_df,
            load_lookup_tables(tables)._replace(
                site=skewed_sites_df.repartition(8, "site_url")
            ),
        )
        tasks_pdf = dimension_df.select(
            "buid", "site_url", F.spark_partition_id().alias("task")
        ).toPandas()
    rows_per_task = tasks_pdf[tasks_pdf.buid == buid].task.value_counts()
    assert rows_per_task.sum() >= 20_000
    assert rows_per_task.max() <= rows_per_task.sum() / 4


def test_full_order_rows_shuffle_once_to_join_all_four_rankings(spark, awkward):
    tables = open_tables(spark, awkward)
    orders_df = materialize(load_latest_orders(tables))
    with settings(spark, LARGE_TABLE_CONF):
        downstream_ops = operators_above(
            get_physical_plan(
                build_business_dimension(orders_df, load_lookup_tables(tables))
            ),
            r"FileScan.*bte_custname",
        )
    assert downstream_ops.partition("Inner")[2].count("Exchange") == 1


def test_latest_fetches_bucketed_rows_without_shuffle(spark, warehouse):
    rows = [
        (1, "a", 5),
        (2, "a", 5),
        (2, "a", 5),
        (2, "a", 4),
        (2, "b", 1),
        (None, "b", 2),
        (3, None, None),
    ]
    df = make_df(
        "id int, key string, time int, etl_time string",
        *((*row, PERIOD) for row in rows),
    )
    table = warehouse.versioned("dwd.things").replace(df.limit(0))
    BucketedTableWriter(table, ["id"]).merge(df, PERIOD)
    with settings(spark, LARGE_TABLE_CONF):
        result_df = latest.latest(table.read(), KEY, ["time", "id"], ends_in_id=True)
        assert "Exchange" not in operators_above(
            get_physical_plan(result_df), r"FileScan.*etl_time.*Bucketed: true"
        )
        assert row_counts(result_df.drop("etl_time")) == row_counts(
            [(2, "a", 5), (2, "a", 5), (None, "b", 2), (3, None, None)]
        )
