"""Tests that streaming loads are unaffected by arrival order, replays, restarts and table size."""

import os
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    FEED,
    row_counts,
    data_files,
    write_feed_files,
    make_df,
    operators_above,
)
from tierhouse.operators.history import OPEN_END
from tierhouse.operators.merge import current_rows
from tierhouse.operators.rows import DELETED
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.files import Folder
from tierhouse.sources.tables import PeriodTable
from tierhouse.streaming.fold import IncrementalTable
from tierhouse.streaming.loads import (
    StreamedHistory,
    append_ready_files,
    append_rows,
    keyed_table,
)

SCHEMA = "id int, name string, etl_time string"
FIRST = "20190313"
SECOND = "20190314"
THIRD = "20190315"

INCREMENTS = [
    [(1, "new", SECOND), (2, "old", FIRST), (None, "n", FIRST)],
    [(1, "late", FIRST), (2, "new", SECOND), (None, "n", FIRST)],
    [(1, "new", SECOND), (2, "rival", SECOND)],
]
MERGED = (
    [(1, "new", SECOND)] * 2
    + [(2, "new", SECOND), (2, "rival", SECOND)]
    + [(None, "n", FIRST)] * 2
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)

    def after(self, rows):
        make_df(SCHEMA, *rows).write.mode("append").parquet(self.folder)
        return self.spark.readStream.schema(SCHEMA).parquet(self.folder)


@pytest.fixture
def source(spark, inbox):
    return FileStreamSource(spark, inbox)


@pytest.fixture
def table(warehouse):
    return keyed_table(warehouse.versioned("dwd.things"), ["id"])


def test_micro_batch_replay_is_idempotent(table):
    for batch_id in (0, 0, 1, 2, 1, 2):
        table.absorb(make_df(SCHEMA, *INCREMENTS[batch_id]), batch_id)
    assert row_counts(table.table.read()) == row_counts(MERGED)


@pytest.mark.parametrize("increments", [1, 2, 4, 5])
def test_table_matches_batch_result_after_each_micro_batch(
    warehouse, table, source, increments
):
    rng = Random(increments)
    rows = [
        (rng.choice([None, *range(30)]), rng.choice("ab"), rng.choice([FIRST, SECOND]))
        for _ in range(80)
    ]
    batch_size = len(rows) // increments
    for end in range(batch_size, len(rows) + 1, batch_size):
        table.follow(source.after(rows[end - batch_size : end])).awaitTermination()
        assert row_counts(warehouse.read("dwd.things")) == row_counts(
            current_rows(make_df(SCHEMA, *rows[:end]), ["id"])
        )


def test_merge_shuffles_incoming_rows_once_without_shuffling_existing_rows(
    spark, table, tmp_path, monkeypatch
):
    plans = []
    original_write = BucketedTableWriter._write_buckets

    def capture_plan_and_write(self, df, num_buckets):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, df, num_buckets)

    monkeypatch.setattr(BucketedTableWriter, "_write_buckets", capture_plan_and_write)
    for batch_id, rows in enumerate(INCREMENTS):
        make_df(SCHEMA, *rows).withColumnRenamed("name", "arriving").write.parquet(
            path := str(tmp_path / str(batch_id))
        )
        table.absorb(
            spark.read.parquet(path).withColumnRenamed("arriving", "name"), batch_id
        )
    assert len(plans) == len(INCREMENTS)
    assert [
        operators_above(plan, "FileScan.*arriving#").count("Exchange") for plan in plans
    ] == [1, 1, 1]
    assert not any(
        "Exchange" in operators_above(plan, "Bucketed: true") for plan in plans[1:]
    )
    assert row_counts(table.table.read()) == row_counts(MERGED)


def test_recomputes_only_affected_groups_including_null_keys(warehouse):
    def count_folds(df):
        return df.groupBy("id", "name").agg((F.sum("folds") + 1).alias("folds"))

    schema = "id int, name string, folds long"
    target = IncrementalTable(
        warehouse.versioned("mart.things"), ["id", "name"], count_folds
    )
    for batch_id, keys in enumerate(
        [
            [(1, "a"), (2, "a"), (1, None), (None, None)],
            [(1, None)],
            [(1, None), (1, "a")],
        ]
    ):
        target.absorb(make_df(schema, *((*key, 0) for key in keys)), batch_id)
    assert row_counts(warehouse.read("mart.things")) == row_counts(
        [(1, "a", 2), (2, "a", 1), (1, None, 3), (None, None, 1)]
    )


def test_stream_merges_into_batch_loaded_table(table):
    table.table.replace(make_df(SCHEMA, *INCREMENTS[0]), label=SECOND)
    for batch_id, rows in enumerate(INCREMENTS[1:]):
        table.absorb(make_df(SCHEMA, *rows), batch_id)
    assert row_counts(table.table.read()) == row_counts(MERGED)


def test_crash_between_write_and_checkpoint_does_not_duplicate_rows(table, source):
    class CrashAfterWriteTable(IncrementalTable):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise RuntimeError("made to fail")

    table.follow(source.after(INCREMENTS[0])).awaitTermination()
    with pytest.raises(StreamingQueryException):
        CrashAfterWriteTable(table.table, table.keys, table.fold).follow(
            source.after(INCREMENTS[1])
        ).awaitTermination()
    table.follow(source.after(INCREMENTS[2])).awaitTermination()
    assert row_counts(table.table.read()) == row_counts(MERGED)


def test_long_running_query_picks_up_new_files(spark, source, tmp_path):
    query = append_rows(
        source.after(INCREMENTS[0]), str(tmp_path / "log"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        source.after(INCREMENTS[1])
        # The first call may return based on a directory listing that started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_counts(spark.read.parquet(str(tmp_path / "log"))) == row_counts(
        INCREMENTS[0] + INCREMENTS[1]
    )


def test_file_is_loaded_exactly_once_after_check_file_arrives(warehouse, inbox):
    log = warehouse.partitioned("dwd.log")

    def load_and_count():
        append_ready_files(FEED, Folder(warehouse.spark, str(inbox)), log)
        return row_counts(log.read())

    write_feed_files(inbox, FIRST, (1, "half"), check=False)
    write_feed_files(inbox, SECOND, data=False)
    write_feed_files(inbox, THIRD, (3, "never"), check=False)
    assert load_and_count() == row_counts([])

    write_feed_files(inbox, SECOND, (2, "b"))
    assert load_and_count() == row_counts([(2, "b", SECOND, 0)])
    files_before = data_files(log.folder.path)

    write_feed_files(inbox, FIRST, (1, "half"), (1, "whole"))
    os.utime(inbox / f"thing_{FIRST}.dat", (10**9, 10**9))
    assert (
        load_and_count()
        == load_and_count()
        == row_counts(
            [(2, "b", SECOND, 0), (1, "half", FIRST, 0), (1, "whole", FIRST, 0)]
        )
    )
    assert files_before < data_files(log.folder.path)


def test_files_from_failed_micro_batch_are_retried_on_next_run(warehouse, inbox):
    class UnwritableTable(PeriodTable):
        def overwrite_periods(self, df, expected=()):
            raise OSError("made to fail")

    folder = Folder(warehouse.spark, str(inbox))
    log = warehouse.partitioned("dwd.log")
    write_feed_files(inbox, FIRST, (1, "a"))
    append_ready_files(FEED, folder, log)
    write_feed_files(inbox, SECOND, (2, "b"))
    with pytest.raises(StreamingQueryException):
        append_ready_files(
            FEED, folder, UnwritableTable(warehouse.spark, log.folder.path)
        )

    (inbox / f"thing_{FIRST}.dat").unlink()
    write_feed_files(inbox, THIRD, (3, "c"))
    append_ready_files(FEED, folder, log)
    assert row_counts(log.read()) == row_counts(
        [(1, "a", FIRST, 0), (2, "b", SECOND, 0), (3, "c", THIRD, 0)]
    )


def test_empty_file_is_loaded_once_and_overwrites_its_period(warehouse, inbox):
    existing_df = make_df(
        f"{FEED.raw_schema().toDDL()}, {DELETED} int", (1, "a", FIRST, 0)
    )
    log = warehouse.partitioned("dwd.log").load(existing_df)
    write_feed_files(inbox, FIRST)
    for _ in range(2):
        append_ready_files(FEED, Folder(warehouse.spark, str(inbox)), log)
    assert (log.periods(), log.read().count(), len(log.unused_folders())) == (
        [FIRST],
        0,
        1,
    )


def test_load_populates_raw_table_and_ignores_unmatched_files(warehouse, inbox):
    for unmatched_name in (f"thing_{FIRST}.dat.10:30", "thing_[*] {a,b}.dat"):
        (inbox / unmatched_name).write_text("9\x01stray\n")
    for period in (FIRST, SECOND):
        write_feed_files(inbox, period, (1, "a"))
    log = warehouse.partitioned("dwd.log")
    raw = warehouse.partitioned("ods.log")
    append_ready_files(FEED, Folder(warehouse.spark, str(inbox)), log, raw)
    assert (
        row_counts(raw.read())
        == row_counts(log.read().drop(DELETED))
        == row_counts([(1, "a", FIRST), (1, "a", SECOND)])
    )


def test_late_arriving_data_splits_and_merges_scd2_versions(warehouse):
    schema = "id int, etl_time string, time int, name string"
    tables = warehouse.versioned("dim.things"), warehouse.versioned("dim.states")
    history = StreamedHistory(*tables, ["id"], "time", ["name"])
    day1, day2, day3 = (date(2019, 3, day) for day in (13, 14, 15))
    initial_versions = [(1, "a", day1, OPEN_END), (2, None, day1, OPEN_END)]

    initial_rows = [
        (1, FIRST, 0, "a"),
        (1, THIRD, 0, "a"),
        (2, FIRST, 0, None),
        (None, FIRST, 0, "n"),
    ]
    history.absorb(make_df(schema, *initial_rows), 0)
    assert row_counts(warehouse.read("dim.things")) == row_counts(initial_versions)

    # Simulate a crash between the state and history table writes, then replay the micro-batch.
    late_df = make_df(schema, (1, SECOND, 0, "b"))
    history.states.absorb(late_df, 1)
    history.absorb(late_df, 1)
    expected = [
        (1, "a", day1, day2),
        (1, "b", day2, day3),
        (1, "a", day3, OPEN_END),
        initial_versions[1],
    ]
    assert row_counts(warehouse.read("dim.things")) == row_counts(expected)

    history.absorb(make_df(schema, (1, SECOND, 1, "a")), 2)
    assert row_counts(warehouse.read("dim.things")) == row_counts(initial_versions)
