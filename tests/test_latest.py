"""Test latest-row selection and the dimension's ranking and tie-breaking rules."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import write_tables
from tests.helpers import row_counts, make_df
from tierhouse.operators.latest import latest, top_k_ranks_per_key
from tierhouse.queries import dimension

pytestmark = pytest.mark.usefixtures("spark")

LOAD_METADATA = {"etl_time": "20190312", "record_is_delete": 0, "edition": 1}


def march_timestamp(day, microsecond=0):
    return datetime(2019, 3, day, 10, 0, 0, microsecond)


def test_latest_matches_window_rank_one():
    rng = random.Random(0)
    value_pools = ([None, *range(30)], [None, 0, 1], [None, 0, 1], "xy")
    df = make_df(
        "key int, a int, b int, rest string",
        *(tuple(map(rng.choice, value_pools)) for _ in range(150))
    )
    rank = F.rank().over(
        Window.partitionBy("key").orderBy(
            F.desc_nulls_last("a"), F.desc_nulls_last("b")
        )
    )
    assert row_counts(latest(df, ["key"], ["a", "b"])) == row_counts(
        df.withColumn("r", rank).filter("r = 1").drop("r")
    )


def test_latest_handles_hash_collisions():
    # Spark's hash functions skip nulls, so all three rows hash to the same value.
    df = make_df("key int, a int, b int", (1, 1, None), (1, None, 1), (None, 1, 1))
    assert row_counts(latest(df, ["key"], ["a", "b"])) == row_counts(
        [(1, 1, None), (None, 1, 1)]
    )


def test_top_k_ties_share_rank_and_leave_gaps():
    counts_df = make_df(
        "area string, n long",
        ("a", 9),
        ("a", 9),
        ("a", 5),
        ("a", 5),
        ("a", 4),
        (None, 1),
    )
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 5, 3), ("a", 5, 3), (None, 1, 1)]
    assert row_counts(
        top_k_ranks_per_key(counts_df, ["area"], "n", 3, "rank")
    ) == row_counts(expected)


def test_selects_latest_live_order_per_business(spark, tmp_path):
    orders = [
        ("later wins", 1, march_timestamp(2)),
        ("later wins", 2, march_timestamp(1)),
        ("fractions are ignored", 3, march_timestamp(1, 900000)),
        ("fractions are ignored", 4, march_timestamp(1, 100000)),
        ("unfinished beats second 0", 5, None),
        ("unfinished beats second 0", 6, datetime(1970, 1, 1)),
        ("overtaken", 7, march_timestamp(9)),
        ("active at the deletion", 8, march_timestamp(10)),
        ("no times at all", 9, None),
        ("no times at all", 10, march_timestamp(9)),
        ("deletion does not count", 11, march_timestamp(1)),
    ]
    deleted_buids = ("overtaken", "active at the deletion", "no times at all")
    deletions = [
        LOAD_METADATA | {"buid": buid, "delete_time": march_timestamp(day)}
        for buid in deleted_buids
        for day in (5, 10)
    ]
    for disqualifying_fields in (
        {"edition": 0},
        {"edition": None},
        {"record_is_delete": 1},
    ):
        deletions.append(
            LOAD_METADATA
            | {"buid": "deletion does not count", "delete_time": march_timestamp(10)}
            | disqualifying_fields
        )
    raw_orders = [
        LOAD_METADATA | {"buid": buid, "id": order_id, "complete_time": complete_time}
        for buid, order_id, complete_time in orders
    ]

    folder = write_tables(
        tmp_path, {"biz_order_ods": raw_orders, "biz_order_his": deletions}
    )
    result_df = dimension.latest_live_order(spark, folder)
    assert sorted(row.id for row in result_df.collect()) == [1, 4, 5, 8, 9, 11]


def test_latest_site_prefers_live_over_deleted_row_only_if_reviewed(spark, tmp_path):
    base_site = LOAD_METADATA | {"id": 1, "modify_time": march_timestamp(1)}
    tables = {
        "site": [
            base_site | {"buid": "reviewed", "info_audit_status": 0},
            base_site | {"buid": "not reviewed"},
        ],
        "site_del": [
            base_site | {"buid": buid, "del_time": march_timestamp(2)}
            for buid in ("reviewed", "not reviewed")
        ],
    }
    result_df = dimension.latest_site(spark, write_tables(tmp_path, tables)).select(
        "buid", "del_time"
    )
    assert row_counts(result_df) == row_counts(
        [("reviewed", None), ("not reviewed", march_timestamp(2))]
    )
