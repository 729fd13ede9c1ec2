"""Test landing and exporting file-based feeds."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import (
    FEED,
    row_counts,
    data_files,
    write_feed_files,
    with_failing_row,
    make_df,
)
from tierhouse.jobs.loads import Land
from tierhouse.sources.feeds import (
    Deliveries,
    MissingDeliveryError,
    dump_text,
    export_deliveries,
    find_deliveries,
)
from tierhouse.sources.files import Folder

RAW_SCHEMA = "id bigint, name string, etl_time string"
FIRST = "20190313"
SECOND = "20190314"
THIRD = "20190315"


@pytest.fixture
def landing(inbox):
    return Land(FEED, str(inbox), "ods.things")


def test_landing_loads_every_line_and_is_idempotent(warehouse, inbox, landing):
    write_feed_files(
        inbox,
        FIRST,
        (1, ""),
        (1, ""),
        (2, "\\N"),
        (),
        ("id", "name"),
        (3,),
        (4, ' "a" ', "spare"),
    )
    expected = [
        (1, ""),
        (1, ""),
        (2, None),
        (None, None),
        (None, "name"),
        (3, None),
        (4, ' "a" '),
    ]
    for _ in range(2):
        assert row_counts(landing.run(warehouse, FIRST)) == row_counts(
            [(*row, FIRST) for row in expected]
        )


@pytest.mark.parametrize("lacking", ["data", "check"])
def test_incomplete_delivery_raises_and_loads_no_rows(
    warehouse, inbox, landing, lacking
):
    write_feed_files(inbox, FIRST, (1, "a"), **{lacking: False})
    with pytest.raises(MissingDeliveryError):
        landing.run(warehouse, FIRST)
    assert warehouse.read("ods.things").isEmpty()


def test_backlog_skips_and_reports_incomplete_periods(warehouse, inbox, landing):
    write_feed_files(inbox, FIRST, (1, "a"), check=False)
    write_feed_files(inbox, SECOND, data=False)
    write_feed_files(inbox, THIRD, (3, "c"))
    write_feed_files(inbox, "20190230", (9, "stray"))
    for _ in range(2):
        assert landing.run_backlog(warehouse) == Deliveries(
            ready=[THIRD], incomplete=[FIRST, SECOND]
        )
        assert row_counts(warehouse.read("ods.things")) == row_counts([(3, "c", THIRD)])


def test_empty_correction_clears_only_its_partition(
    warehouse, inbox, landing, tmp_path
):
    write_feed_files(inbox, FIRST, (1, "a"))
    write_feed_files(inbox, SECOND, (2, "b"))
    landing.run_backlog(warehouse)
    first_partition_files = data_files(
        f"{warehouse.path('ods.things')}/etl_time={FIRST}"
    )

    write_feed_files(tmp_path, SECOND)
    Land(FEED, str(tmp_path), "ods.things").run_backlog(warehouse)
    assert row_counts(warehouse.read("ods.things")) == row_counts([(1, "a", FIRST)])
    assert data_files(warehouse.path("ods.things")) == first_partition_files


def test_byte_order_mark_is_stripped_from_every_line(warehouse, inbox, landing):
    write_feed_files(inbox, FIRST, *[("\N{BOM}7", "a")] * 2)
    assert row_counts(landing.run(warehouse, FIRST)) == row_counts(
        [(7, "a", FIRST)] * 2
    )


def test_failed_export_leaves_no_data_or_check_files(spark, inbox):
    failing_df = with_failing_row(make_df(RAW_SCHEMA, (1, "a", FIRST)), "name").fillna(
        FIRST, ["etl_time"]
    )
    with pytest.raises(SparkRuntimeException):
        export_deliveries(failing_df, FEED, Folder(spark, str(inbox)))
    assert not list(inbox.glob("[!_]*"))


def test_missing_folder_has_no_deliveries(spark, tmp_path):
    assert find_deliveries(
        FEED, Folder(spark, str(tmp_path / "nowhere"))
    ) == Deliveries([], [])


def test_dump_text_overwrites_only_previous_dumps(spark, tmp_path):
    for name in ("old", "new"):
        dump_text(make_df("id int, name string", (None, name)), str(tmp_path / "dump"))
    assert row_counts(spark.read.text(str(tmp_path / "dump"))) == row_counts(
        [("\\N\x01new",)]
    )
    with pytest.raises(FileExistsError):
        dump_text(make_df("id int"), str(tmp_path))
    assert (tmp_path / "dump").exists()
