"""Generate small synthetic tables that cover the edge cases the data model allows.

Values are sampled from small pools so that nulls, ties, duplicate rows, duplicate keys and boundary values
occur in combination.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierhouse.plans.model import FEEDS, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NON_NULLABLE_COLUMNS = {"etl_time", "record_is_delete"}
NON_NULLABLE_HISTORY_COLUMNS = {
    "buid",
    "dw_beg_date",
    "dw_end_date",
    "industry_type",
    "order_price",
}

TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(1970, 1, 1, 0, 0, 1),
    datetime(2018, 6, 30, 23, 59, 59, 999999),
    datetime(2018, 7, 1),
    datetime(2019, 1, 1),
    datetime(2019, 1, 20, 8),
    datetime(2019, 2, 28, 23, 59, 59),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 3, 10, 2, 30, 0, 100000),
    datetime(2019, 3, 10, 2, 30, 0, 900000),
    datetime(2019, 3, 13),
]
DATES = [
    date(2018, 6, 30),
    date(2018, 7, 1),
    date(2018, 7, 31),
    date(2018, 8, 1),
    date(2019, 1, 15),
    date(2019, 2, 28),
]
DATES += [date(2019, 3, day) for day in (1, 12, 13, 14, 16, 20)]
BUSINESS_IDS = [
    "",
    " ",
    "b1",
    "B1 ",
    " B1",
    "é1",
    "É1",
    "😀",
    "ｚ",
    *["B0"] * 6,
    *(f"B{n}" for n in range(1, 30)),
]
PERIODS = [
    "20181231",
    "20190101",
    "20190206",
    "20190228",
    *(f"201903{day}" for day in (12, 13, 13, 14, 16, 31)),
]

VALUE_POOLS = {
    "buid": BUSINESS_IDS,
    "id": [*range(-1, 60), 2**53 + 1],
    "order_id": range(12),
    "sps_orderid": range(14),
    "edition": [0, 1, 1, 2, -1],
    "status": [0, 1, 2, 3, 3, 9],
    "order_price": [30, 58, 128, 0, -5, 99],
    "sale_item_price": [5, 99, 100, 1288, -7],
    "area_code": ["01", "1", "01 ", "02", ""],
    "sale_item_code": [
        "A",
        "A-1",
        "A-1-1",
        "A-1-1-1",
        "a-1",
        "A-2-1",
        "A-2-1-1",
        "A-1-1-1-1",
        "",
        "-",
        "--1-1",
    ],
    "cooperator": ["AbC", "ÉRV", " Pad ", "", "X" * 19, "X" * 20, "😀" * 19],
    "partner_code": ["p", "q", "r", "s", "t", ""],
    "sms_id": ["m"],
    "industry_id": ["A1", "A1", "B2", "Z9", "a1", "9x", " A", "Ｂ1", "[", ""],
    "industry_type": ["A1", "Z"],
    "attr_key": [
        "PM_HYSAAS",
        "PM_HYSAAS",
        "pm_hysaas",
        "PM_HYSAAS ",
        "PM_TERM",
        "PM_PAYMODE",
        "PM_PROMO",
    ],
    "cust_id": ["", *map(str, range(2500))],
    "crmcustid": ["", *map(str, range(2500))],
    "record_is_delete": [0, 0, 0, 0, 1],
    "dw_beg_date": DATES,
    "dw_end_date": [*DATES, *[date(9999, 12, 31)] * 8],
    "etl_time": PERIODS,
    "int": [0, 1],
    "double": [0.0, -0.0, 0.1 + 0.2, 1e-300, 1.5e300],
    "string": [
        "",
        " a\t",
        "x\r\ny",
        "u\x01v",
        "\\N",
        "\\\nN",
        "NULL",
        'q"|\\',
        "语\u2028",
        "long " * 8000,
    ],
    "timestamp_ntz": TIMESTAMPS,
}

# Deliberately malformed numeric and timestamp strings.
BAD_NUMBERS = [
    "",
    " 7",
    "7 ",
    "+7",
    "7.0",
    "1e3",
    "７",
    "-",
    "n/a",
    "7\u2028",
    "007",
    "-0",
    str(2**31),
    str(2**63),
]
BAD_TIMESTAMPS = [
    "",
    "2019-03-13",
    "2019-02-29 00:00:00",
    "2019-03-13 24:00:00",
    "2019-03-13 10:00:60",
]
BAD_TIMESTAMPS += [
    "2019-03-13T10:00:00",
    "2019-03-13 10:00:00.",
    "2019-03-13 10:00:00.1234567",
    "2019-3-13 10:00:00",
]
BAD_TIMESTAMPS += [
    "2019-03-13 10:00:00Z",
    "0000-01-01 00:00:00",
    "2019-03-13 10:00:00.5",
]

# Path stem -> (data file line count, has check file). A line count of None means the data file is missing.
DELIVERIES = {
    "inbox/work_job_20190313": (60, True),
    "inbox/work_job_20190314": (20, True),
    "inbox/work_job_20190315": (5, False),
    "inbox/work_job_20190317": (0, True),
    "inbox/work_job_20190318": (None, True),
    "inbox/work_job_20190230": (3, True),
    "inbox/work_job_2019031": (3, True),
    "resend/work_job_20190313": (0, True),
    "resend/work_job_20190314": (4, False),
    "resend/work_job_20190315": (4, True),
    "inbox/order_attr_20190313": (60, True),
    "inbox/order_attr_20190314": (0, True),
    "inbox/order_attr_20190315": (7, True),
    "inbox/order_attr_20190316": (7, False),
    "inbox/order_attr_20190402": (7, True),
    "inbox/industry_201902": (30, True),
    "inbox/industry_201903": (30, True),
    "inbox/industry_201906": (3, True),
    "inbox/industry_201913": (3, True),
    "inbox/biz_order_his_20190310023000": (20, True),
    "inbox/biz_order_his_20190313120007": (0, True),
    "inbox/biz_order_his_20190314000000": (9, True),
    "inbox/biz_order_his_20190315000000": (9, False),
    "inbox/biz_order_his_20190313250000": (3, True),
}
UNMATCHED_FILES = [
    "inbox/work_job_20190313.dat.tmp",
    "inbox/WORK_JOB_20190313.dat",
    "inbox/old/work_job_20190313.dat",
]
UNMATCHED_FILES += [
    "inbox/order_attr_20190313 (copy) [1]: 50%.dat",
    "inbox/order_attr_20190313xdat",
]


def _column_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table].split(","))


def _random_value(rng: random.Random, table: str, column: str, dtype: str) -> object:
    if column == "etl_time" and table in ("industry", "biz_order_his"):
        return (
            rng.choice(PERIODS)[:6]
            if table == "industry"
            else rng.choice(PERIODS) + "060000"
        )
    non_nullable = (
        NON_NULLABLE_HISTORY_COLUMNS if table == "biz_info" else NON_NULLABLE_COLUMNS
    )
    return (
        None
        if column not in non_nullable and rng.random() < 0.15
        else rng.choice(VALUE_POOLS.get(column) or VALUE_POOLS[dtype])
    )


def _random_rows(rng: random.Random, table: str, n_rows: int) -> list[dict]:
    """Generate random rows. About a third copy an earlier row with up to three values resampled."""
    columns = list(_column_types(table).items())
    rows = []
    for _ in range(n_rows):
        is_copy = rows and rng.random() < 0.35
        sampled_columns = (
            rng.sample(columns, rng.randint(0, min(3, len(columns))))
            if is_copy
            else columns
        )
        rows.append(
            (rng.choice(rows) if is_copy else {})
            | {
                name: _random_value(rng, table, name, dtype)
                for name, dtype in sampled_columns
            }
        )
    return rows


def _random_line(rng: random.Random, feed: str) -> str:
    fields = []
    for name, dtype in FEEDS[feed].fields.items():
        value = _random_value(rng, feed, name, dtype)
        if dtype != "string" and rng.random() < 0.2:
            value = rng.choice(
                BAD_TIMESTAMPS if dtype == "timestamp_ntz" else BAD_NUMBERS
            )
        fields.append(
            "\\N" if value is None else str(value).replace("\r", "").replace("\n", "")
        )
    return "\x01".join(
        rng.choice(
            [
                *[fields] * 10,
                [],
                fields[:2],
                [*fields, "spare"],
                list(FEEDS[feed].fields),
            ]
        )
    )


def _generate_archive_rows(rng: random.Random, deliveries: dict) -> list[dict]:
    lines = [(path, "stray") for path in UNMATCHED_FILES]
    for stem, (n_lines, has_check_file) in deliveries.items():
        feed = stem.split("/")[1].rsplit("_", 1)[0]
        if n_lines is not None:
            texts = [_random_line(rng, feed) for _ in range(n_lines)]
            lines += [(f"{stem}.dat", text) for text in (None, *texts, *texts[:3])]
        if has_check_file:
            lines.append((f"{stem}.chk", rng.choice([None, "done"])))
    rng.shuffle(lines)
    return [
        {"line_id": line_id, "file_path": path, "line_text": text}
        for line_id, (path, text) in enumerate(lines)
    ]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every warehouse table as Parquet. Omitted tables are empty and omitted values are null."""
    for table in SCHEMAS:
        schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in _column_types(table).items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(
    seed: int, deliveries: dict = DELIVERIES
) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    sizes = {
        "biz_order_ods": 400,
        "biz_info": 200,
        "biz_order_his": 30,
        "city": 6,
        "item_price": 10,
    }
    tables = {
        table: _random_rows(rng, table, sizes.get(table, 80))
        for table in SCHEMAS
        if table != "feed_line"
    }
    for table in ("site", "work_job"):
        tables[f"{table}_del"] += [
            row | {"del_time": rng.choice([None, *TIMESTAMPS])}
            for row in tables[table][::2]
        ]
    return tables | {"feed_line": _generate_archive_rows(rng, deliveries)}
