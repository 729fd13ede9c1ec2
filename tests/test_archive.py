"""Test the delivery archive and its data quality checks using files on disk."""

import pytest

from tests.helpers import FEED, row_counts, write_feed_files, make_df
from tierhouse.sources.archive import (
    archive_files,
    find_malformed_lines,
    delivery_calendar,
    feed_files_filter,
    restore_files,
)
from tierhouse.sources.files import Folder


@pytest.fixture
def archive(spark, tmp_path, inbox):
    # The last three lines are deliberately malformed test data.
    write_feed_files(inbox, "20190227", (1, "a"), (1, "a"), ("x", "b"), (2,), ())
    write_feed_files(inbox, "20190301", check=False)
    write_feed_files(inbox, "20190302", data=False)
    (inbox / "notes 1+1 é.txt").write_text("stray\n")
    return archive_files(Folder(spark, str(tmp_path)), "inbox")


def test_restored_files_produce_identical_archive(spark, archive, tmp_path):
    restore_dir = Folder(spark, str(tmp_path / "another place"))
    restore_files(archive, restore_dir)
    assert row_counts(
        archive_files(restore_dir, "inbox").drop("line_id")
    ) == row_counts(archive.drop("line_id"))
    assert ("inbox/notes 1+1 é.txt", "stray") in row_counts(archive.drop("line_id"))


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        restore_files(
            make_df("file_path string, line_text string", ("../out", "x")),
            Folder(spark, f"{tmp_path}/root"),
        )
    assert not (tmp_path / "out").exists()


def test_non_feed_files_are_not_restored_and_bom_is_accepted(spark, tmp_path):
    suffixes = [".dat", ".dat.10:30", " copy.dat", "[*].dat", ".dat/part"]
    rows = [(f"inbox/thing_20190313{suffix}", "\N{BOM}7\x01a") for suffix in suffixes]
    files = make_df("file_path string, line_text string", *rows)
    restore_files(
        files.filter(feed_files_filter([FEED], "inbox")), Folder(spark, str(tmp_path))
    )
    assert Folder(spark, str(tmp_path / "inbox")).names() == ["thing_20190313.dat"]
    assert find_malformed_lines(files, FEED, "inbox").isEmpty()


def test_delivery_calendar_distinguishes_empty_from_missing_and_reports_gaps(archive):
    expected = [("20190227", True, True, 5), ("20190228", False, False, None)]
    expected += [("20190301", True, False, 0), ("20190302", False, True, None)]
    assert row_counts(
        delivery_calendar(archive, {"thing": FEED}, "inbox").drop("feed")
    ) == row_counts(expected)


def test_malformed_lines_are_reported_with_reason(archive):
    expected = [
        ("x\x01b", 2, "unreadable", "id"),
        ("2", 1, "field_count", None),
        ("", 1, "field_count", None),
    ]
    assert row_counts(
        find_malformed_lines(archive, FEED, "inbox").drop("line_id", "file_path")
    ) == row_counts(expected)
