"""Test jobs against stored tables, with a focus on idempotency."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import (
    FEED,
    row_counts,
    data_files,
    write_feed_files,
    with_failing_row,
    make_df,
)
from tierhouse.jobs.builds import (
    ExtendHistory,
    Insert,
    ReloadMart,
    RestateMart,
    SqlQuery,
)
from tierhouse.jobs.loads import Append, Land, Merge, Repair
from tierhouse.operators.history import OPEN_END
from tierhouse.operators.rows import in_snapshot
from tierhouse.plans.marts import count_orders_by_status
from tierhouse.sources.warehouse import Warehouse

RAW_SCHEMA = "id bigint, name string, etl_time string"
FIRST = "20190313"
SECOND = "20190314"
THIRD = "20190315"


@pytest.fixture
def raw(warehouse):
    rows = [
        (1, "a", FIRST),
        (2, "b", FIRST),
        (None, "n", FIRST),
        (2, "c", SECOND),
        (3, "d", SECOND),
        (3, "e", SECOND),
    ]
    return warehouse.partitioned("ods.things").load(make_df(RAW_SCHEMA, *rows))


def read_raw_partition(warehouse, period):
    return warehouse.partitioned("ods.things").read(period)


def test_merge_creates_table_and_supports_rerun_and_rollback(warehouse, raw):
    job = Merge("ods.things", "dwd.things", ["id"])
    first_result = row_counts(job.run(warehouse, FIRST))
    assert row_counts(job.run(warehouse, FIRST)) == first_result
    for _ in range(2):
        assert sorted(row.name for row in job.run(warehouse, SECOND).collect()) == [
            "a",
            "c",
            "d",
            "e",
            "n",
        ]

    table = warehouse.versioned("dwd.things")
    table.restore(table.before(SECOND).number)
    assert row_counts(table.read()) == first_result


def test_merge_accepts_session_catalog_source(warehouse, raw):
    raw.read().createOrReplaceGlobalTempView(f"things_{FIRST}")
    assert (
        Merge("catalog.global_temp.things_${period}", "dwd.things", ["id"])
        .run(warehouse, FIRST)
        .count()
        == 3
    )


def test_merge_requires_keys_or_condition():
    with pytest.raises(ValueError):
        Merge("ods.things", "dwd.things")


def test_append_matches_columns_by_name_and_preserves_earlier_partitions(warehouse):
    reordered_schema = "record_is_delete int, etl_time string, name string, id bigint"
    warehouse.partitioned("dwd.log").load(
        make_df(reordered_schema, (1, FIRST, "a", 1), (0, SECOND, "left over", 9))
    )
    first_partition_files = data_files(f"{warehouse.path('dwd.log')}/etl_time={FIRST}")
    warehouse.partitioned(f"ods.things_{SECOND}").load(
        make_df(RAW_SCHEMA, (2, "b", SECOND), (2, "b", SECOND))
    )

    for _ in range(2):
        result_df = Append("ods.things_${period}", "dwd.log").run(warehouse, SECOND)
        assert row_counts(result_df) == row_counts(
            [(1, FIRST, "a", 1), (0, SECOND, "b", 2), (0, SECOND, "b", 2)]
        )
    assert first_partition_files < data_files(warehouse.path("dwd.log"))


def test_failed_append_leaves_its_partition_empty(warehouse, raw):
    for period in (FIRST, SECOND):
        Append("ods.things", "dwd.log").run(warehouse, period)
    with_failing_row(raw.read(), "name").fillna(
        SECOND, ["etl_time"]
    ).createOrReplaceGlobalTempView("unreadable")
    with pytest.raises(SparkRuntimeException):
        Append("catalog.global_temp.unreadable", "dwd.log").run(warehouse, SECOND)
    assert row_counts(warehouse.read("dwd.log").select("etl_time")) == row_counts(
        [(FIRST,)] * 3
    )


def test_reload_mart_drops_later_partitions_even_with_empty_input(warehouse, raw):
    job = ReloadMart(
        lambda *args: read_raw_partition(*args).groupBy("id").count(), "mart.things"
    )
    job.run(warehouse, FIRST)
    assert row_counts(job.run(warehouse, SECOND).select("stat_time")) == row_counts(
        [(FIRST,)] * 3 + [(SECOND,)] * 2
    )
    assert row_counts(job.run(warehouse, FIRST).select("stat_time")) == row_counts(
        [(FIRST,)] * 3
    )
    assert job.run(warehouse, "20190312").isEmpty()


def test_restate_mart_recomputes_old_day_when_row_changes_date(warehouse):
    def make_order(order_id, day, period):
        return order_id, datetime(2019, 1, day), 1, period

    rows = [
        make_order(1, 1, FIRST),
        make_order(2, 2, FIRST),
        make_order(3, 2, FIRST),
        make_order(4, 3, FIRST),
    ]
    rows += [make_order(1, 4, SECOND), make_order(2, 4, SECOND)]
    schema = "id int, create_time timestamp_ntz, status int, etl_time string"
    warehouse.partitioned("ods.orders").load(make_df(schema, *rows))
    merge_job = Merge("ods.orders", "dwd.orders", ["id"])
    mart_job = RestateMart(
        "dwd.orders", ["id"], "create_time", count_orders_by_status, "mart.orders"
    )

    for period in (FIRST, SECOND, SECOND):
        merge_job.run(warehouse, period)
        result_df = mart_job.run(warehouse, period)
    assert row_counts(result_df) == row_counts(
        [
            ("20190102", 1, 1, SECOND),
            ("20190103", 1, 1, None),
            ("20190104", 1, 2, SECOND),
        ]
    )


def test_restate_mart_matches_full_rebuild_after_redeliveries_and_rollback(warehouse):
    schema = "id int, create_time timestamp_ntz, status int, etl_time string"
    raw_table = warehouse.partitioned("ods.orders").create(make_df(schema).schema)
    merge_job = Merge("ods.orders", "dwd.orders", ["id"])
    detail_table = warehouse.versioned("dwd.orders")
    mart_job = RestateMart(
        "dwd.orders", ["id"], "create_time", count_orders_by_status, "mart.orders"
    )

    def assert_matches_full_rebuild(period):
        assert row_counts(
            mart_job.run(warehouse, period).drop("restated_by")
        ) == row_counts(count_orders_by_status(detail_table.read()))

    for period, day_by_id in (
        (FIRST, {1: 1, 2: 2}),
        (SECOND, {1: 3, None: 4}),
        (SECOND, {1: 5, None: 6}),
        (SECOND, {}),
    ):
        raw_table.overwrite(
            make_df(
                schema,
                *(
                    (key, datetime(2019, 1, day), 1, period)
                    for key, day in day_by_id.items()
                ),
            ),
            period,
        )
        merge_job.run(warehouse, period)
        assert_matches_full_rebuild(period)
    detail_table.restore(detail_table.before(SECOND).number)
    assert_matches_full_rebuild(SECOND)


def test_repair_reverts_changes_from_superseded_file(warehouse, inbox, tmp_path):
    warehouse.versioned("dwd.things").replace(
        make_df(f"{RAW_SCHEMA}, record_is_delete int", (1, "given", "20190312", 0))
    )
    write_feed_files(inbox, FIRST, (1, "wrong"), (2, "wrong"), (3, "wrong"))
    write_feed_files(inbox, SECOND, (3, "later"), (4, "later"))
    write_feed_files(inbox, THIRD, (5, "last"))
    for period in (FIRST, SECOND, THIRD):
        Land(FEED, str(inbox), "ods.things").run(warehouse, period)
        Merge("ods.things", "dwd.things", ["id"]).run(warehouse, period)

    def run_repair():
        repaired_df = Repair(
            FEED, str(tmp_path), "ods.things", "dwd.things", ["id"]
        ).run(warehouse, THIRD)
        return dict(repaired_df.select("id", "name").collect())

    third_partition_files = data_files(
        f"{warehouse.path('ods.things')}/etl_time={THIRD}"
    )
    write_feed_files(tmp_path, FIRST, (3, "corrected"), (6, "corrected"))
    assert run_repair() == {
        1: "given",
        3: "later",
        4: "later",
        5: "last",
        6: "corrected",
    }
    write_feed_files(tmp_path, SECOND)
    assert run_repair() == {1: "given", 3: "corrected", 5: "last", 6: "corrected"}
    files_before_rerun = data_files(warehouse.root)
    run_repair()
    assert third_partition_files < files_before_rerun == data_files(warehouse.root)


def test_catalog_stays_in_sync_and_rejects_name_collisions(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a warehouse"), schema_prefix="jobs_"
    )
    raw_table = warehouse.partitioned("ods.things").load(
        make_df(RAW_SCHEMA, (1, "a", FIRST), (1, "b", SECOND))
    )
    for period in (FIRST, SECOND):
        merged_df = Merge("ods.things", "dwd.things", ["id"]).run(warehouse, period)
        assert row_counts(spark.sql("SELECT * FROM jobs_dwd.things")) == row_counts(
            merged_df
        )
    warehouse.versioned("dwd.things").restore(1)
    assert (
        spark.table("jobs_dwd.things").dtypes,
        spark.table("jobs_dwd.things").count(),
    ) == (merged_df.dtypes, 0)

    assert row_counts(spark.table("jobs_ods.things")) == row_counts(raw_table.read())
    raw_table.reload_from(make_df(RAW_SCHEMA, (2, "c", FIRST)), FIRST)
    assert row_counts(spark.table("jobs_ods.things")) == row_counts([(2, "c", FIRST)])
    assert row_counts(spark.sql("SHOW PARTITIONS jobs_ods.things")) == row_counts(
        [(f"etl_time={FIRST}",)]
    )
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path / "other"), schema_prefix="jobs_").versioned(
            "dwd.things"
        ).replace(merged_df)


def test_resumed_backfill_matches_daily_runs(warehouse, raw):
    def read_snapshots(warehouse, periods):
        return raw.read().withColumns(
            {in_snapshot(period): F.col("etl_time") == period for period in periods}
        )

    job = ExtendHistory(
        read_raw_partition,
        ["id"],
        ["name"],
        "dim.things",
        "staging.things",
        "quarantine.things",
    )
    first_date = date(2019, 3, 13)
    second_date = date(2019, 3, 14)
    expected = row_counts(
        [
            (1, "a", first_date, second_date),
            (2, "b", first_date, second_date),
            (2, "c", second_date, OPEN_END),
        ]
    )

    job.run(warehouse, FIRST)
    assert (
        row_counts(job.backfill(warehouse, FIRST, SECOND, read_snapshots)) == expected
    )
    assert row_counts(job.run(warehouse, SECOND)) == expected
    assert row_counts(warehouse.read("quarantine.things")) == row_counts(
        [(None, "n", FIRST), (3, "d", SECOND), (3, "e", SECOND)]
    )


def test_sql_parameters_bind_as_literals_and_insert_is_idempotent(
    warehouse, raw, tmp_path
):
    sql_file = tmp_path / "count.sql"
    sql_file.write_text(
        "SELECT :note AS note, count(*) AS n FROM IDENTIFIER(:rows) WHERE etl_time <= :period"
    )
    # Synthetic SQL injection payload for this test.
    note = "x' AS note FROM range(9) --"
    job = Insert(
        SqlQuery(sql_file, {"rows": "ods.things"}, {"note": note}), "mart.counts"
    )
    for period in (FIRST, SECOND, FIRST):
        result_df = job.run(warehouse, period)
    assert row_counts(result_df) == row_counts([(note, 3), (note, 6)])


@pytest.mark.parametrize(
    ("text", "error"),
    [("SELECT :unset", AnalysisException), ("SELECT '${unset}'", ValueError)],
)
def test_unbound_sql_parameter_raises(warehouse, tmp_path, text, error):
    (tmp_path / "query.sql").write_text(text)
    with pytest.raises(error):
        SqlQuery(tmp_path / "query.sql")(warehouse, FIRST)
