"""Test SCD Type 2 histories with hand-computed cases and randomized cases verified day by day."""

import random
from collections import Counter
from datetime import date

import pytest

from tests.helpers import row_counts, make_df
from tierhouse.operators.coverage import audit_ranges, count_keys_by_day, merge_ranges
from tierhouse.operators.history import (
    OPEN_END,
    apply_snapshot,
    empty_history,
    roll_back_history,
    find_snapshot_conflicts,
    valid_on,
)

pytestmark = pytest.mark.usefixtures("spark")

SNAPSHOT_SCHEMA = "key string, value string"
HISTORY_SCHEMA = f"{SNAPSHOT_SCHEMA}, dw_beg_date date, dw_end_date date"
KEY = ["key"]


def march_date(day):
    return date(2019, 3, day) if day else OPEN_END


def versions(*rows):
    """Build a history from (key, value, begin, end) tuples. Bounds are days in March; None is open-ended."""
    return make_df(
        HISTORY_SCHEMA,
        *(
            (key, value, march_date(begin), march_date(end))
            for key, value, begin, end in rows
        ),
    )


@pytest.fixture
def stored():
    return versions(
        ("A", "x", 1, 13),
        ("A", "y", 13, None),
        ("B", "x", 1, 12),
        ("C", "x", 5, 20),
        ("D", None, 2, None),
    )


@pytest.fixture
def ranges():
    rng = random.Random(0)
    range_starts = [
        (str(rng.randrange(25)), rng.choice(["x", None]), rng.randint(2, 20))
        for _ in range(90)
    ]
    random_ranges = [
        (key, value, begin, begin + rng.randint(-1, 6))
        for key, value, begin in range_starts
    ]
    return random_ranges + random_ranges[:5]


def test_roll_back_history(stored):
    expected_df = versions(
        ("A", "x", 1, None),
        ("B", "x", 1, 12),
        ("C", "x", 5, None),
        ("D", None, 2, None),
    )
    assert row_counts(roll_back_history(stored, march_date(13))) == row_counts(
        expected_df
    )
    assert row_counts(
        roll_back_history(roll_back_history(stored, march_date(15)), march_date(13))
    ) == row_counts(expected_df)


def test_apply_snapshot_handles_changed_deleted_unchanged_and_new_keys(stored):
    snapshot_df = make_df(SNAPSHOT_SCHEMA, ("A", "z"), ("D", None), ("E", "x"))
    expected = [
        ("A", "x", 1, 13),
        ("A", "z", 13, None),
        ("B", "x", 1, 12),
        ("C", "x", 5, 13),
    ]
    expected += [("D", None, 2, None), ("E", "x", 13, None)]
    assert row_counts(
        apply_snapshot(stored, snapshot_df, KEY, march_date(13))
    ) == row_counts(versions(*expected))
    assert row_counts(
        apply_snapshot(versions(*expected), snapshot_df, KEY, march_date(13))
    ) == row_counts(versions(*expected))
    assert row_counts(
        roll_back_history(versions(*expected), march_date(13))
    ) == row_counts(roll_back_history(stored, march_date(13)))


def test_conflicting_keys_keep_their_rolled_back_state():
    snapshot_df = make_df(
        SNAPSHOT_SCHEMA, ("A", "y"), ("A", "z"), ("E", "x"), ("E", None), (None, "x")
    )
    assert row_counts(find_snapshot_conflicts(snapshot_df, KEY)) == row_counts(
        snapshot_df
    )
    result_df = apply_snapshot(
        versions(("A", "x", 1, 14)), snapshot_df, KEY, march_date(13)
    )
    assert row_counts(result_df) == row_counts(versions(("A", "x", 1, None)))


def test_history_reproduces_each_applied_snapshot():
    rng = random.Random(0)
    snapshots = {
        day: [
            (key, rng.choice(["x", None])) for key in "ABCDEFGH" if rng.random() < 0.7
        ]
        for day in (1, 2, 3)
    }
    history_df = empty_history(make_df(SNAPSHOT_SCHEMA))
    for day, rows in snapshots.items():
        history_df = make_df(
            HISTORY_SCHEMA,
            *apply_snapshot(
                history_df, make_df(SNAPSHOT_SCHEMA, *rows), KEY, march_date(day)
            ).collect(),
        )

    for day, rows in snapshots.items():
        assert row_counts(
            history_df.filter(valid_on(march_date(day))).select("key", "value")
        ) == row_counts(rows)
    assert row_counts(merge_ranges(history_df, ["key", "value"])) == row_counts(
        history_df
    )


def test_merge_ranges_returns_contiguous_intervals(ranges):
    covered_days = {
        (key, value, day)
        for key, value, begin, end in ranges
        for day in range(begin, end)
    }
    expected = [
        (
            key,
            value,
            day,
            next(
                end for end in range(day, 31) if (key, value, end) not in covered_days
            ),
        )
        for key, value, day in covered_days
        if (key, value, day - 1) not in covered_days
    ]
    assert row_counts(merge_ranges(versions(*ranges), ["key", "value"])) == row_counts(
        versions(*expected)
    )


def test_audit_ranges_matches_brute_force(ranges):
    expected = []
    for key in {row[0] for row in ranges}:
        key_ranges = [
            range(begin, end) for row_key, _, begin, end in ranges if row_key == key
        ]
        versions_per_day = Counter(day for days in key_ranges for day in days)
        num_overlapping = sum(
            any(versions_per_day[day] > 1 for day in days) for days in key_ranges
        )
        num_gap_days = (
            max(versions_per_day) - min(versions_per_day) + 1 - len(versions_per_day)
            if versions_per_day
            else 0
        )
        num_empty = sum(not days for days in key_ranges)
        expected.append(
            (
                key,
                len(key_ranges),
                0,
                num_empty,
                num_overlapping,
                num_gap_days,
                not num_empty and not num_overlapping,
            )
        )
    assert row_counts(audit_ranges(versions(*ranges), KEY)) == row_counts(expected)


def test_count_keys_by_day_matches_brute_force(ranges):
    covered_days = {
        (key, value, day)
        for key, value, begin, end in ranges
        for day in range(begin, end)
        if 5 <= day <= 18
    }
    expected = [
        (march_date(day), value, count)
        for (value, day), count in Counter(row[1:] for row in covered_days).items()
    ]
    assert row_counts(
        count_keys_by_day(
            versions(*ranges), KEY, ["value"], march_date(5), march_date(18)
        )
    ) == row_counts(expected)
