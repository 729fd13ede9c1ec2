"""DuckDB SQL for the expected results of the feed jobs."""

from tierhouse.plans.model import ORDER_FEED
from tierhouse.queries.common_sql import (
    FEED_FIELDS,
    PERIOD_FORMATS,
    feed_files,
    feed_rows,
    field_value,
    landed_rows,
    ready_periods,
)

LANDED_PERIOD = f"SELECT * FROM ({landed_rows('work_job')}) WHERE etl_time = '20190313'"

LANDED_BACKLOG = landed_rows("order_attr")

CORRECTED_PERIODS = f"""
    SELECT * FROM ({landed_rows("work_job")}) WHERE etl_time NOT IN ({ready_periods("work_job", "resend")})
    UNION ALL {landed_rows("work_job", "resend")}"""


def _build_readiness_sql(feed: str, unit: str | None) -> str:
    period_format = PERIOD_FORMATS[feed]
    series_expr = f"generate_series(strptime(min(period), '{period_format}'), strptime(max(period), '{period_format}'), INTERVAL 1 {unit})"
    period_expr = (
        f"strftime(unnest({series_expr}), '{period_format}')" if unit else "period"
    )
    return f"""(
        WITH came AS (
            SELECT period, bool_or(extension = 'dat') AS dat, bool_or(extension = 'chk') AS chk,
                   count(line_text) FILTER (extension = 'dat') AS lines
            FROM ({feed_files(feed)}) GROUP BY period)
        SELECT '{feed}' AS feed, period AS run_period, dat IS TRUE AS has_data, chk IS TRUE AS has_check,
               CASE WHEN dat THEN lines END AS line_count, CASE WHEN dat AND chk THEN 0 ELSE 2 END AS status
        FROM (SELECT {period_expr} AS period FROM came) LEFT JOIN came USING (period))"""


_PERIOD_UNITS = {
    "work_job": "DAY",
    "order_attr": "DAY",
    "industry": "MONTH",
    "biz_order_his": None,
}

READINESS = " UNION ALL ".join(
    _build_readiness_sql(feed, unit) for feed, unit in _PERIOD_UNITS.items()
)


def _build_malformed_lines_sql(feed: str) -> str:
    fields = FEED_FIELDS[feed]
    parse_error_cases = " ".join(
        rf"WHEN f[{position}] <> '\N' AND ({field_value(position, data_type)}) IS NULL THEN '{name}'"
        for position, (name, data_type) in enumerate(fields.items(), 1)
    )
    return f"""
        SELECT line_id, file_path, CAST(len(f) AS INT) AS field_count,
               CASE WHEN len(f) <> {len(fields)} THEN 'field_count' ELSE 'unreadable' END AS problem,
               CASE WHEN len(f) <> {len(fields)} THEN NULL {parse_error_cases} END AS bad_column
        FROM ({feed_files(feed)})
        WHERE extension = 'dat' AND line_text IS NOT NULL AND (problem = 'field_count' OR bad_column IS NOT NULL)"""


MALFORMED_LINES = " UNION ALL ".join(map(_build_malformed_lines_sql, FEED_FIELDS))

UNRECONCILED_ROWS = f"""
    SELECT id, order_id, attr_key, attr_value, create_time,
           count(*) FILTER (delivered) AS feed_copies, count(*) FILTER (NOT delivered) AS detail_copies
    FROM (SELECT *, true AS delivered FROM ({feed_rows("order_attr")})
          UNION ALL SELECT * EXCLUDE (record_is_delete), false FROM order_attr)
    WHERE etl_time = '20190313'
    GROUP BY ALL HAVING feed_copies <> detail_copies"""

_CLEANED_TEXT_COLUMNS = ", ".join(
    rf"nullif(regexp_replace({name}, '[\r\n\x01]', '', 'g'), '\N') AS {name}"
    for name, data_type in ORDER_FEED.fields.items()
    if data_type == "string"
)

ROUND_TRIP_ORDERS = f"SELECT * REPLACE ({_CLEANED_TEXT_COLUMNS}) FROM biz_order_ods"

PUBLISHED_WORK_JOBS = (
    "SELECT * EXCLUDE (record_is_delete) FROM work_job WHERE record_is_delete = 0"
)
