"""Tests for write isolation and atomicity in partitioned and versioned tables."""

from contextlib import suppress
from functools import partial
from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import row_counts, data_files, with_failing_row, make_df
from tierhouse.sources import files
from tierhouse.sources.files import Folder, CommitLog
from tierhouse.sources.tables import STORED_PERIOD, MissingTableError

SCHEMA = "etl_time string, name string"
FIRST = "20190312"
SECOND = "20190313"
THIRD = "20190314"


def names(*values):
    return make_df("name string", *((value,) for value in values))


@pytest.fixture
def log(warehouse):
    return warehouse.partitioned("dwd.log").load(
        make_df(SCHEMA, (FIRST, "a"), (SECOND, "b"), (THIRD, "c"))
    )


@pytest.fixture
def table(warehouse):
    return warehouse.versioned("dwd.things").replace(names("a"))


def test_overwrite_preserves_files_in_other_partitions(log):
    other_files = {
        file for file in data_files(log.folder.path) if SECOND not in file.parent.name
    }
    log.overwrite(names("x", "x"), SECOND)
    assert log.read().dtypes == make_df(SCHEMA).dtypes
    assert row_counts(log.read()) == row_counts(
        [(FIRST, "a"), (SECOND, "x"), (SECOND, "x"), (THIRD, "c")]
    )
    assert other_files < data_files(log.folder.path)


def test_clear_drops_partition_keeps_backup_and_is_idempotent(spark, log):
    files_before = data_files(log.folder.path)
    for _ in range(2):
        log.clear([SECOND, "20200101"])
    assert row_counts(log.read()) == row_counts([(FIRST, "a"), (THIRD, "c")])
    assert log.periods() == [FIRST, THIRD]
    assert {
        file.parent.name for file in files_before - data_files(log.folder.path)
    } == {f"etl_time={SECOND}"}
    assert spark.read.parquet(log.folder.path).count() == 2
    assert [len(data_files(backup)) for backup in log.unused_folders()] == [1]


def test_load_keeps_rows_with_null_period(log):
    log.load(make_df(SCHEMA, (None, "d")))
    assert (log.periods(), log.read().count()) == ([FIRST, SECOND, THIRD], 4)


def test_reload_discards_later_periods(log):
    log.reload_from(names("x"), SECOND)
    assert row_counts(log.read()) == row_counts([(FIRST, "a"), (SECOND, "x")])


def test_failed_overwrite_leaves_rows_and_files_unchanged(log):
    files_before = data_files(log.folder.path)
    with pytest.raises(SparkRuntimeException):
        log.overwrite(with_failing_row(names("x", "y"), "name"), SECOND)
    assert row_counts(log.read()) == row_counts(
        [(FIRST, "a"), (SECOND, "b"), (THIRD, "c")]
    )
    assert data_files(log.folder.path) == files_before


def test_failed_reload_leaves_table_unchanged(log):
    with pytest.raises(SparkRuntimeException):
        log.reload_from(with_failing_row(names("x"), "name"), FIRST)
    assert row_counts(log.read()) == row_counts(
        [(FIRST, "a"), (SECOND, "b"), (THIRD, "c")]
    )


def crash_before_move(monkeypatch, move_index, operation):
    """Run `operation`, injecting a crash before move `move_index` (zero-based). Return whether it was triggered."""
    move_counter = count()
    original_move_in = Folder.move_in

    def crashing_move_in(folder, source, name):
        if next(move_counter) == move_index:
            raise SystemExit
        original_move_in(folder, source, name)

    with monkeypatch.context() as patch, suppress(SystemExit):
        patch.setattr(Folder, "move_in", crashing_move_in)
        operation()
    monkeypatch.setattr(files, "_OWN_PATHS", set())
    return next(move_counter) > move_index


def test_reload_is_atomic_at_every_crash_point(warehouse, log, monkeypatch):
    old_rows = row_counts(log.read())
    new_rows = row_counts([(FIRST, "x")])
    for move_index in count():
        table_copy = warehouse.partitioned(f"dwd.copy_{move_index}").load(log.read())
        if not crash_before_move(
            monkeypatch, move_index, partial(table_copy.reload_from, names("x"), FIRST)
        ):
            break
        visible_rows = row_counts(table_copy.read())
        assert visible_rows in (old_rows, new_rows)
        table_copy.overwrite(names("y"), "20190401")
        assert row_counts(table_copy.read()) == visible_rows + row_counts(
            [("20190401", "y")]
        )
    assert move_index > 4


@pytest.fixture
def busy_log(warehouse):
    periods = [
        "20190130",
        "20190131",
        "20190131",
        "20190201",
        "20190202",
        "20190301",
        "20190302",
    ]
    return warehouse.partitioned("dwd.busy").load(
        make_df(SCHEMA, *((period, "a") for period in periods))
    )


def test_compaction_preserves_rows_and_rewrites_only_uncompacted_closed_months(
    busy_log,
):
    rows = row_counts(busy_log.read())
    periods = busy_log.periods()
    assert busy_log.compact("201902") == (["201901"], 6, 5)
    assert busy_log.compact("201903") == (["201902"], 5, 4)
    assert busy_log.compact("201903") == ([], 4, 4)
    assert (row_counts(busy_log.read()), busy_log.periods()) == (rows, periods)
    partitions = {row[STORED_PERIOD] for row in busy_log.read_with_units().collect()}
    assert partitions == {"201901", "201902", "20190301", "20190302"}


def test_compacted_period_can_be_overwritten_or_cleared_individually(busy_log):
    busy_log.compact("201904")
    busy_log.overwrite(names("new"), "20190131")
    busy_log.clear(["20190201", "20190301", "20190302"])
    expected = [("20190130", "a"), ("20190131", "new"), ("20190202", "a")]
    assert (row_counts(busy_log.read()), row_counts(busy_log.read("20190130"))) == (
        row_counts(expected),
        row_counts(expected[:1]),
    )
    assert busy_log.compact("201904").months == ["201901"]
    assert row_counts(busy_log.read()) == row_counts(expected)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(busy_log, monkeypatch):
    rows = row_counts(busy_log.read())
    for move_index in (3, 5, 1, 1, 1, 1):
        assert crash_before_move(
            monkeypatch, move_index, partial(busy_log.compact, "201903")
        )
        assert row_counts(busy_log.read()) == rows
    assert (busy_log.compact("201903").files_after, row_counts(busy_log.read())) == (
        4,
        rows,
    )


def test_overwrite_can_read_from_target_partition(log):
    log.overwrite(log.read(SECOND).union(log.read(SECOND)), SECOND)
    assert row_counts(log.read(SECOND)) == row_counts([(SECOND, "b")] * 2)


def test_schema_mismatch_is_rejected_before_write(log):
    for schema in ("name int", "other string", "name string, other string"):
        with pytest.raises(ValueError, match="do not fit"):
            log.overwrite(make_df(schema), SECOND)
    assert log.read().count() == 3


def test_rejects_path_traversal_in_period_and_table_name(warehouse, log):
    with pytest.raises(ValueError):
        log.overwrite(names("x"), "x/../..")
    with pytest.raises(ValueError):
        warehouse.versioned("dwd.../things")


def test_rejects_conflicting_table_types_at_same_path(warehouse, log, table):
    with pytest.raises(FileExistsError):
        warehouse.partitioned("dwd.things").load(log.read())
    with pytest.raises(ValueError):
        warehouse.versioned("dwd.log")


def test_reading_missing_table_raises(warehouse):
    for name in ("dwd.nothing", "input.nothing"):
        with pytest.raises(MissingTableError):
            warehouse.read(name)


def test_update_can_read_target_table_without_affecting_existing_readers(table):
    snapshot_df = table.read()
    table.update(lambda df: df.union(df))
    assert (snapshot_df.count(), table.read().count()) == (1, 2)


def test_failed_update_leaves_table_unchanged(table):
    with pytest.raises(SparkRuntimeException):
        table.update(lambda df: with_failing_row(names("x", "y"), "name"))
    assert row_counts(table.read()) == row_counts([("a",)])
    assert len(table.unused_folders()) == 1


def test_failed_first_write_does_not_create_table(warehouse):
    with pytest.raises(SparkRuntimeException):
        warehouse.versioned("dwd.things").replace(with_failing_row(names("x"), "name"))
    assert not warehouse.versioned("dwd.things").exists()


def test_restore_does_not_copy_data_files(table):
    table.replace(names("b"))
    files_before = data_files(table.folder.path)
    table.restore(1)
    assert row_counts(table.read()) == row_counts([("a",)])
    assert data_files(table.folder.path) == files_before


def test_version_before_period_skips_reruns_of_that_period(table):
    for label in (FIRST, SECOND, SECOND, THIRD):
        table.replace(names(label), label)
    assert row_counts(table.read(table.before(SECOND))) == row_counts([(FIRST,)])


def test_successive_rollbacks_restore_original_as_base_for_next_write(table):
    table.replace(names("b"), FIRST).replace(names("c"), SECOND)
    for label, expected in ((SECOND, "b"), (SECOND, "b"), (FIRST, "a")):
        table.restore(table.before(label).number)
        assert row_counts(table.read()) == row_counts([(expected,)])
    assert row_counts(
        table.read(table.replace(names("d"), SECOND).before(SECOND))
    ) == row_counts([("a",)])


def test_retention_keeps_files_used_by_backups_or_written_by_other_runs(
    warehouse, table, monkeypatch
):
    monkeypatch.setattr(files, "_OWN_PATHS", set())
    table = warehouse.versioned("dwd.things", backups=1)
    table.replace(names("b")).replace(names("c")).append(names("d"), "more").replace(
        names("e")
    )
    with pytest.raises(SparkRuntimeException):
        table.update(lambda df: with_failing_row(df, "name"))
    for _ in range(2):
        assert table.retain() == [table.folder / table.version(1).parts[table.BASE]]
    assert [
        version.number for version in table.versions() if not table.is_stored(version)
    ] == [2]
    with pytest.raises(MissingTableError):
        table.restore(2)
    table.restore(4)
    assert row_counts(table.read()) == row_counts(names("c", "d"))


def test_append_with_existing_label_replaces_that_part(table):
    table.append(names("b"), "one").append(names("c"), "two").append(names("d"), "one")
    assert row_counts(table.read()) == row_counts(names("a", "c", "d"))


def test_update_fails_to_commit_after_concurrent_write(table):
    def transform_with_concurrent_write(df):
        table.replace(names("first"))
        return names("second")

    with pytest.raises(FileExistsError):
        table.update(transform_with_concurrent_write)
    assert row_counts(table.read()) == row_counts([("first",)])


def test_commit_log_finds_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "journal"))
    for commit_number in range(1, 12):
        assert commit_log.last_number() == commit_number - 1
        commit_log.add(commit_number, {"text": "é"})
    assert commit_log.read(11) == {"text": "é"}
