"""DuckDB SQL fragments shared by the expected-result queries."""

OPEN_END = "DATE '9999-12-31'"
TRACKED_COLUMNS = "sms_id, area_code, partner_code, industry_type, order_price, status"
LAST_ACTIVITY_TIME = "greatest(create_time, update_time, recept_time, complete_time, construct_time, audit_time)"
COMPLETION_SECONDS = "date_diff('second', date_trunc('second', create_time), date_trunc('second', complete_time))"

ITEM_CODE = """o.sale_item_code || CASE length(o.sale_item_code) - length(replace(o.sale_item_code, '-', ''))
    WHEN 1 THEN '-1-1' WHEN 2 THEN '-1' ELSE '' END"""
PRICE = "CASE WHEN o.order_price IN (30, 58, 128, 238, 518) THEN o.order_price ELSE coalesce(p.sale_item_price, 30) END"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

FEED_FIELDS = {
    "work_job": {
        "id": "BIGINT",
        "buid": "TEXT",
        "sms_id": "TEXT",
        "status": "INT",
        "modify_time": "TIMESTAMP",
    },
    "order_attr": {
        "id": "BIGINT",
        "order_id": "BIGINT",
        "attr_key": "TEXT",
        "attr_value": "TEXT",
        "create_time": "TIMESTAMP",
    },
    "industry": {
        "id": "BIGINT",
        "buid": "TEXT",
        "industry_id": "TEXT",
        "industry_name": "TEXT",
        "modify_time": "TIMESTAMP",
    },
    "biz_order_his": {"buid": "TEXT", "edition": "INT", "delete_time": "TIMESTAMP"},
}
PERIOD_FORMATS = {
    "work_job": "%Y%m%d",
    "order_attr": "%Y%m%d",
    "industry": "%Y%m",
    "biz_order_his": "%Y%m%d%H%M%S",
}


def field_value(position: int, data_type: str) -> str:
    """Return a SQL expression that parses the field at the 1-based `position` of the split line `f`."""
    raw_field = f"f[{position}]"
    if data_type == "TEXT":
        return rf"nullif({raw_field}, '\N')"
    if data_type == "TIMESTAMP":
        format_check = f"regexp_full_match({raw_field}, '{_TIMESTAMP_PATTERN}') AND {raw_field} >= '0001'"
    else:
        format_check = rf"regexp_full_match({raw_field}, '-?\d+')"
    return f"CASE WHEN {format_check} THEN try_cast({raw_field} AS {data_type}) END"


def feed_files(feed: str, drop_folder: str = "inbox") -> str:
    """Return SQL for a feed's archived file lines, with their `period`, `extension` and field array `f`."""
    path_pattern = rf"^{drop_folder}/{feed}_(\d+)\.(dat|chk)$"
    period_format = PERIOD_FORMATS[feed]
    return f"""
        SELECT *, regexp_extract(file_path, '{path_pattern}', 1) AS period, regexp_extract(file_path, '{path_pattern}', 2) AS extension,
               string_split(ltrim(line_text, chr(65279)), chr(1)) AS f
        FROM feed_line WHERE strftime(try_strptime(period, '{period_format}'), '{period_format}') = period"""


def ready_periods(feed: str, drop_folder: str = "inbox") -> str:
    """Return SQL for the periods that have both a data file and a check file."""
    return f"SELECT period FROM ({feed_files(feed, drop_folder)}) GROUP BY period HAVING count(DISTINCT extension) = 2"


def feed_rows(feed: str, drop_folder: str = "inbox") -> str:
    """Return SQL for the parsed rows of all of a feed's data files."""
    fields = enumerate(FEED_FIELDS[feed].items(), 1)
    columns = ", ".join(
        f"{field_value(position, data_type)} AS {name}"
        for position, (name, data_type) in fields
    )
    return f"""
        SELECT {columns}, period AS etl_time FROM ({feed_files(feed, drop_folder)})
        WHERE extension = 'dat' AND line_text IS NOT NULL"""


def landed_rows(feed: str, drop_folder: str = "inbox") -> str:
    """Return SQL for the parsed rows of a feed's ready periods."""
    return f"SELECT * FROM ({feed_rows(feed, drop_folder)}) WHERE etl_time IN ({ready_periods(feed, drop_folder)})"


def table_after_append(table: str, periods_sql: str) -> str:
    """Return SQL for a keyless detail table after appending the feed periods selected by `periods_sql`."""
    return f"""
        SELECT * FROM {table} WHERE etl_time NOT IN ({periods_sql})
        UNION ALL
        SELECT *, 0 FROM ({feed_rows(table)}) WHERE etl_time IN ({periods_sql})"""


def table_after_upsert(
    table: str, periods_sql: str, source_sql: str | None = None
) -> str:
    """Return SQL for a detail table after upserting the selected periods in order, from its feed or `source_sql`."""
    source_sql = source_sql or feed_rows(table)
    return f"""
        WITH loaded AS ({periods_sql}),
             delta AS (SELECT *, 0 AS record_is_delete FROM ({source_sql}) WHERE etl_time IN (FROM loaded))
        SELECT * FROM {table} a
        WHERE NOT EXISTS (FROM delta b WHERE b.id = a.id) AND NOT (id IS NULL AND etl_time IN (FROM loaded))
        UNION ALL
        SELECT * FROM delta QUALIFY id IS NULL OR etl_time = max(etl_time) OVER (PARTITION BY id)"""


def consecutive_ready_periods(
    feed: str, start_date: str, unit: str, ready_periods_sql: str | None = None
) -> str:
    """Return SQL for the ready periods from `start_date`, stopping at the first day or month that is not ready."""
    period_start = f"strptime(period, '{PERIOD_FORMATS[feed]}')"
    return f"""
        SELECT period FROM ({ready_periods_sql or ready_periods(feed)}) WHERE try({period_start}) >= DATE '{start_date}'
        QUALIFY date_diff('{unit}', DATE '{start_date}', try({period_start})) + 1 = row_number() OVER (ORDER BY period)"""


def orders_as_of(period: str) -> str:
    """Return SQL for the current orders, using increments up to and including `period`."""
    return f"""
        SELECT * FROM biz_order_ods WHERE etl_time <= '{period}'
        QUALIFY id IS NULL OR etl_time = max(etl_time) OVER (PARTITION BY id)"""


CURRENT_ORDERS = orders_as_of("99991231")
