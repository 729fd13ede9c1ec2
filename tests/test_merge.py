"""Test upserts and row-level updates and deletes."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, make_df
from tierhouse.operators.merge import (
    current_rows,
    current_rows_at,
    flag_deleted,
    upsert,
    upsert_on,
)
from tierhouse.operators.rows import (
    delete_where,
    in_snapshot,
    scan_period,
    through_period,
    update_where,
)

pytestmark = pytest.mark.usefixtures("spark")

SCHEMA = "id int, value string, etl_time string"
OLD, NEW = "20190312", "20190313"


def test_upsert_replaces_full_rows_and_never_matches_null_keys():
    target_df = make_df(
        SCHEMA, (1, "a", OLD), (2, "b", OLD), (2, "b2", OLD), (None, "n", OLD)
    )
    delta_df = make_df(
        SCHEMA, (2, None, NEW), (3, "c", NEW), (3, "c", NEW), (None, "m", NEW)
    )
    merged_df = upsert(target_df, delta_df, ["id"], NEW)
    assert row_counts(merged_df) == row_counts(delta_df) + row_counts(
        [(1, "a", OLD), (None, "n", OLD)]
    )
    assert row_counts(upsert(merged_df, delta_df, ["id"], NEW)) == row_counts(merged_df)
    assert row_counts(upsert(target_df, delta_df.limit(0), ["id"], NEW)) == row_counts(
        target_df
    )


def test_composite_key_containing_null_never_matches():
    target_df = make_df(
        SCHEMA,
        (1, "a", OLD),
        (1, "A", OLD),
        (1, None, OLD),
        (1, None, NEW),
        (7, "x", NEW),
    )
    delta_df = make_df(SCHEMA, (1, "a", NEW), (1, None, NEW))
    retained_rows = [(1, "A", OLD), (1, None, OLD), (7, "x", NEW)]
    assert row_counts(upsert(target_df, delta_df, ["id", "value"], NEW)) == row_counts(
        delta_df
    ) + row_counts(retained_rows)


@pytest.mark.parametrize(
    "match",
    [
        {"condition": "upper(a.value) = upper(b.value) AND a.id <= b.id"},
        {"keys": ["upper(value)"], "condition": "a.id <= b.id"},
        {"keys": ["upper(value)"], "condition": "a.id <= b.id", "greatest": "id"},
    ],
)
def test_equivalent_merge_conditions_give_same_result(match):
    target_df = make_df(
        SCHEMA,
        (1, "a", OLD),
        (5, "A", OLD),
        (6, "a", OLD),
        (None, "a", OLD),
        (1, None, OLD),
        (9, "z", NEW),
    )
    delta_df = make_df(
        SCHEMA, (5, "a", NEW), (2, "a", NEW), (None, "a", NEW), (9, None, NEW)
    )
    merged_df = upsert_on(target_df, delta_df, period=NEW, **match)
    assert row_counts(merged_df) == row_counts(delta_df) + row_counts(
        [(6, "a", OLD), (None, "a", OLD), (1, None, OLD)]
    )
    assert row_counts(
        upsert_on(merged_df, delta_df, period=NEW, **match)
    ) == row_counts(merged_df)


def test_get_current_rows_matches_incremental_upserts():
    rng = random.Random(0)
    periods = [f"2019031{day}" for day in range(4)]
    raw_df = make_df(
        SCHEMA,
        *(
            (rng.choice([None, *range(25)]), rng.choice("ab"), rng.choice(periods))
            for _ in range(90)
        ),
    )
    merged_df = make_df(SCHEMA)
    for period in periods:
        merged_df = upsert(merged_df, scan_period(raw_df, period), ["id"], period)
    assert row_counts(current_rows(raw_df, ["id"])) == row_counts(merged_df)

    snapshots_df = current_rows_at(raw_df, ["id"], periods[1:3])
    for period in periods[1:3]:
        expected_df = current_rows(through_period(raw_df, period), ["id"])
        assert row_counts(
            snapshots_df.filter(in_snapshot(period)).select(raw_df.columns)
        ) == row_counts(expected_df)


def test_delete_keeps_rows_where_condition_is_null():
    assert row_counts(
        delete_where(make_df("n int", (1,), (2,), (None,)), "n = 1")
    ) == row_counts([(2,), (None,)])


def test_update_evaluates_assignments_against_original_values():
    df = make_df("a int, b int", (1, 2), (3, 2), (None, 2))
    swapped_df = update_where(
        df, "a < b", {"a": F.col("b"), "b": F.col("a").cast("bigint")}
    )
    assert swapped_df.dtypes == df.dtypes
    assert row_counts(swapped_df) == row_counts([(2, 1), (3, 2), (None, 2)])


def test_flag_deleted_marks_rows_deleted_at_or_after_last_change():
    schema = "id int, changed int, record_is_delete int"
    target_df = make_df(
        schema, (1, 5, 0), (1, 6, 0), (1, None, 0), (2, None, 0), (3, 9, 1)
    )
    deletions_df = make_df(
        "id int, deleted int", (1, 5), (1, 2), (2, None), (3, 1), (None, 9), (8, 9)
    )
    flagged_df = flag_deleted(target_df, deletions_df, ["id"], "changed", "deleted")
    assert row_counts(flagged_df) == row_counts(
        [(1, 5, 1), (1, 6, 0), (1, None, 1), (2, None, 0), (3, 9, 1)]
    )


@pytest.mark.parametrize(
    "condition", ["a.id < b.id", "a.id = b.id OR a.value = b.value", "a.id = 1"]
)
def test_upsert_on_rejects_condition_without_equi_join_key(condition):
    target_df = make_df(SCHEMA, (1, "a", OLD))
    delta_df = make_df(SCHEMA, (2, "b", NEW))
    with pytest.raises(ValueError, match="equality"):
        upsert_on(target_df, delta_df, condition, NEW)
    assert (
        upsert_on(
            target_df, delta_df, f"a.id + 1 = b.id AND ({condition})", NEW
        ).count()
        >= 1
    )
