"""Test merges into bucketed tables."""

import re
import uuid
from dataclasses import replace

import pytest

from tests.helpers import row_counts, data_files, make_df, operators_above
from tierhouse.jobs.loads import Merge
from tierhouse.jobs.settings import read_batch
from tierhouse.operators.merge import current_rows, upsert
from tierhouse.plans.builders import BATCH_SETTINGS
from tierhouse.session import settings
from tierhouse.sources import buckets
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.tables import VersionedTable
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.loads import keyed_table

SCHEMA = "id bigint, name string, etl_time string"
OLD = "20190312"
FIRST = "20190313"
SECOND = "20190314"
NUM_BUCKETS = 3


def rows(period, ids):
    return make_df(
        SCHEMA,
        *((row_id, f"{period}/{index}", period) for index, row_id in enumerate(ids)),
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "it's a table")).replace(
        rows(OLD, [*range(40), None, *[7] * 5])
    )


@pytest.fixture
def bucketed(table):
    return BucketedTableWriter(table, ["id"], NUM_BUCKETS, hot_rows=3)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plans of bucketed writes with automatic broadcast joins disabled."""
    captured_plans = []
    original_write = BucketedTableWriter._write_buckets

    def capture_plan_and_write(self, df, num_buckets):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, df, num_buckets)

    monkeypatch.setattr(BucketedTableWriter, "_write_buckets", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured_plans


def operators_above_bucketed_scan(plan):
    return operators_above(plan, "Bucketed: true")


def test_bucketed_merge_matches_unbucketed_upsert(spark, table, bucketed):
    merges = [
        (bucketed, FIRST, [1, 1, 50, None, *[8] * 5]),
        (bucketed, FIRST, [1, 1, 50, None, *[8] * 5]),
        (bucketed, SECOND, [7, 8, *[50] * 5]),
        (BucketedTableWriter(table, ["id"], NUM_BUCKETS + 1), SECOND, []),
        (BucketedTableWriter(table, ["etl_time", "id"]), SECOND, [7, 9]),
    ]
    for writer, period, ids in merges:
        expected = row_counts(
            upsert(table.read(), rows(period, ids), writer.keys, period)
        )
        writer.merge(rows(period, ids), period)
        assert row_counts(table.read()) == expected
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("tierhouse_")
    ]


def test_hot_and_null_keys_stay_unbucketed_and_file_count_is_bounded(
    spark, table, bucketed
):
    for i in range(3):
        bucketed.merge(rows(FIRST, range(100 * i + 10, 100 * i + 50)), FIRST)
        bucketed_path, unbucketed_path = (
            table.folder / folder for folder in table.current().parts.values()
        )
        assert {row.id for row in spark.read.parquet(unbucketed_path).collect()} == {
            7,
            None,
        }
        assert len(data_files(bucketed_path)) <= 2 * NUM_BUCKETS


@pytest.mark.parametrize("batch_id", ["daily", "monthly", "all_layers"])
def test_builtin_batch_merges_do_not_shuffle_target_table(warehouse, plans, batch_id):
    warehouse.partitioned("ods.things").load(
        rows(FIRST, range(20)).union(rows(SECOND, range(10, 30)))
    )
    for step in read_batch(
        BATCH_SETTINGS, batch_id, {"inbox": "unused"}
    ).steps.values():
        if isinstance(step.job, Merge):
            for period in (FIRST, SECOND):
                replace(step.job, source="ods.things").run(warehouse, period)
            assert "Exchange" not in operators_above_bucketed_scan(plans[-1])
    assert plans


def test_streaming_merge_does_not_shuffle_target_table(table, plans):
    for batch_id in range(2):
        keyed_table(table, ["id"]).absorb(rows(FIRST, [batch_id]), batch_id)
    assert "Exchange" not in operators_above_bucketed_scan(plans[-1])


def test_hash_join_is_used_only_for_deltas_with_few_keys(bucketed, plans, monkeypatch):
    monkeypatch.setattr(buckets, "HASHED_KEYS", 10)
    for ids in (range(5), range(5), range(50)):
        bucketed.merge(rows(FIRST, ids), FIRST)
    assert [
        re.findall(r"\w+Join", operators_above_bucketed_scan(plan))
        for plan in plans[1:]
    ] == [
        ["ShuffledHashJoin"],
        ["SortMergeJoin"],
    ]


def test_bucket_count_is_persisted_and_scales_with_table_size(
    table, bucketed, monkeypatch
):
    auto_writer = BucketedTableWriter(table, ["id"])

    def merge_and_get_bucket_count(writer):
        writer.merge(rows(FIRST, [1]), FIRST)
        return writer.stored_count(table.current())

    assert list(
        map(merge_and_get_bucket_count, [auto_writer, bucketed, auto_writer])
    ) == [buckets.FEWEST_BUCKETS, NUM_BUCKETS, NUM_BUCKETS]
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 300)
    assert merge_and_get_bucket_count(auto_writer) in (16, 32)


@pytest.fixture
def as_if_large(monkeypatch):
    """Make tiny tables store recent rows separately, even though Parquet footers dominate their file sizes."""
    monkeypatch.setattr(buckets, "CHEAP_BYTES", 0)
    monkeypatch.setattr(buckets, "RECENT_SHARE", 2)


def test_small_deltas_do_not_rewrite_base_files_of_large_table(
    table, plans, as_if_large
):
    writer = BucketedTableWriter(table, ["id"], NUM_BUCKETS)

    def merge_and_get_base_dir(ids):
        expected = row_counts(upsert(table.read(), rows(SECOND, ids), ["id"], SECOND))
        writer.merge(rows(SECOND, ids), SECOND)
        assert row_counts(table.read()) == expected
        assert (
            "Exchange"
            not in table.read()._jdf.queryExecution().executedPlan().toString()
        )
        return table.current().parts[f"{NUM_BUCKETS} buckets of id"]

    assert (
        merge_and_get_base_dir([1])
        == merge_and_get_base_dir([2, 2, 50, None])
        == merge_and_get_base_dir([2, 7])
        != merge_and_get_base_dir(range(9, 5000))
    )
    assert len(table.current().parts) == 2


def test_recent_rows_supersede_only_matching_base_rows(table, bucketed, as_if_large):
    def merge_and_count_parts(ids, writer=bucketed):
        expected = row_counts(
            upsert(table.read(), rows(SECOND, ids), writer.keys, SECOND)
        )
        writer.merge(rows(SECOND, ids), SECOND)
        assert row_counts(table.read()) == expected
        return len(table.current().parts)

    assert [
        merge_and_count_parts([1]),
        merge_and_count_parts([]),
        merge_and_count_parts([2, *[7] * 5]),
    ] == [2, 3, 3]
    earlier_version = table.current()
    earlier_rows = row_counts(table.read())
    assert [merge_and_count_parts([8] * 5), merge_and_count_parts([3])] == [2, 3]
    table.append(rows(FIRST, [3, 4]), "added")
    assert [
        merge_and_count_parts([5]),
        merge_and_count_parts([6]),
        merge_and_count_parts([9], BucketedTableWriter(table, ["name", "id"])),
    ] == [2, 3, 2]
    table.restore(earlier_version.number)
    assert row_counts(table.read()) == earlier_rows


def test_catalog_table_excludes_superseded_rows(spark, tmp_path, as_if_large):
    prefix = f"run_{uuid.uuid4().hex}_"
    table = (
        Warehouse(spark, str(tmp_path), schema_prefix=prefix)
        .versioned("dwd.things")
        .replace(rows(OLD, range(40)))
    )
    for period in (FIRST, SECOND):
        BucketedTableWriter(table, ["id"]).merge(rows(period, [1]), period)
    assert row_counts(
        spark.table(f"{prefix}dwd.things").filter("id = 1")
    ) == row_counts(rows(SECOND, [1]))


def test_unbucketed_rows_are_shuffled_once_when_bucketing(table, plans):
    BucketedTableWriter(table, ["id"], NUM_BUCKETS).merge(rows(FIRST, [1]), FIRST)
    assert operators_above(plans[0], "FileScan").count("Exchange") == 1


def test_out_of_order_merge_keeps_current_rows_and_moves_new_hot_key_out_of_buckets(
    spark, warehouse
):
    table = warehouse.versioned("dwd.things")
    all_deltas = rows(OLD, [])
    for delta in (
        rows(FIRST, [1, 1, 2, 3, None]).union(rows(OLD, [2])),
        rows(FIRST, [1, 1]).union(rows(OLD, [3] * 4)),
    ):
        all_deltas = all_deltas.union(delta)
        BucketedTableWriter(table, ["id"], NUM_BUCKETS, hot_rows=3).merge_newest(delta)
        assert row_counts(table.read()) == row_counts(current_rows(all_deltas, ["id"]))
    assert {row.id for row in table.read_apart(table.current())[1].collect()} == {
        1,
        3,
        None,
    }
