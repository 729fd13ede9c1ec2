"""DuckDB SQL for the expected results of the SCD Type 2 history loads and queries."""

from tierhouse.queries.common_sql import (
    CURRENT_ORDERS,
    OPEN_END,
    TRACKED_COLUMNS,
    orders_as_of,
)
from tierhouse.queries.dimension_sql import build_dimension_sql


def _same_state_condition(left_alias: str, right_alias: str) -> str:
    return " AND ".join(
        f"{left_alias}.{column} IS NOT DISTINCT FROM {right_alias}.{column}"
        for column in f"buid, {TRACKED_COLUMNS}".split(", ")
    )


def _build_rollback_sql(table: str, load_date: str) -> str:
    return f"""
        SELECT * REPLACE (if(dw_end_date >= '{load_date}', {OPEN_END}, dw_end_date) AS dw_end_date)
        FROM {table} WHERE dw_beg_date < '{load_date}'"""


def _history_after_loads(*load_dates: str) -> str:
    """Return SQL for the history after running the daily load for each of `load_dates` in order."""
    ctes = ["history_0 AS (FROM biz_info)"]
    for n, load_date in enumerate(load_dates, 1):
        ctes.append(
            f"""
            old_{n} AS MATERIALIZED ({_build_rollback_sql(f"history_{n - 1}", load_date)}),
            snapshot_{n} AS MATERIALIZED (
                SELECT DISTINCT buid, {TRACKED_COLUMNS} FROM ({build_dimension_sql(orders_as_of(load_date.replace("-", "")))})),
            held_{n} AS (SELECT buid FROM snapshot_{n} GROUP BY buid HAVING count(*) > 1),
            history_{n} AS MATERIALIZED (
                SELECT * REPLACE (CASE
                    WHEN dw_end_date = {OPEN_END} AND buid NOT IN (FROM held_{n})
                         AND NOT EXISTS (FROM snapshot_{n} s WHERE {_same_state_condition("s", "v")})
                    THEN DATE '{load_date}' ELSE dw_end_date END AS dw_end_date)
                FROM old_{n} v
                UNION ALL
                SELECT *, DATE '{load_date}', {OPEN_END} FROM snapshot_{n} s
                WHERE buid NOT IN (FROM held_{n})
                  AND NOT EXISTS (FROM old_{n} v WHERE dw_end_date = {OPEN_END} AND {_same_state_condition("s", "v")}))"""
        )
    return f"WITH {', '.join(ctes)} SELECT * FROM history_{len(load_dates)}"


LOADED_HISTORY = _history_after_loads("2019-03-13")

BACKFILLED_HISTORY = _history_after_loads(
    "2019-03-13", "2019-03-14", "2019-03-15", "2019-03-16"
)

ROLLED_BACK_HISTORY = _build_rollback_sql("biz_info", "2019-03-13")

COMPACTED_HISTORY = f"""
    WITH ranges AS (
            SELECT *, max(dw_end_date) OVER (
                PARTITION BY buid, {TRACKED_COLUMNS} ORDER BY dw_beg_date, dw_end_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM (SELECT DISTINCT * FROM biz_info WHERE dw_beg_date < dw_end_date)),
         islands AS (
            SELECT *, count(*) FILTER (dw_beg_date > reach) OVER (
                PARTITION BY buid, {TRACKED_COLUMNS} ORDER BY dw_beg_date, dw_end_date) AS island
            FROM ranges)
    SELECT buid, {TRACKED_COLUMNS}, min(dw_beg_date) AS dw_beg_date, max(dw_end_date) AS dw_end_date
    FROM islands GROUP BY buid, {TRACKED_COLUMNS}, island"""

INTERVAL_AUDIT = f"""
    WITH ranges AS (
            SELECT buid, dw_beg_date AS b, dw_end_date AS e, lead(dw_beg_date) OVER w AS next_begin,
                   max(dw_end_date) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM biz_info WHERE dw_beg_date < dw_end_date
            WINDOW w AS (PARTITION BY buid ORDER BY dw_beg_date, dw_end_date)),
         faults AS (
            SELECT buid, count(*) FILTER (b < reach OR next_begin < e) AS overlapping,
                   sum(b - reach) FILTER (b > reach) AS gaps
            FROM ranges GROUP BY buid)
    SELECT buid, count(*) AS version_count, count(*) FILTER (dw_end_date = {OPEN_END}) AS open_count,
           count(*) FILTER (dw_end_date <= dw_beg_date) AS empty_count,
           coalesce(max(overlapping), 0) AS overlap_count, CAST(coalesce(max(gaps), 0) AS BIGINT) AS gap_days,
           open_count <= 1 AND empty_count = 0 AND overlap_count = 0 AS is_sound
    FROM biz_info LEFT JOIN faults USING (buid) GROUP BY buid"""

MONTH_ENDS = "SELECT last_day(unnest(generate_series(DATE '2018-07-01', DATE '2019-02-01', INTERVAL 1 MONTH))) AS day"

MONTH_END_SNAPSHOTS = f"""
    SELECT DISTINCT day AS snapshot_date, buid, {TRACKED_COLUMNS}
    FROM ({MONTH_ENDS}) JOIN biz_info ON dw_beg_date <= day AND day < dw_end_date
    QUALIFY dw_beg_date = max(dw_beg_date) OVER (PARTITION BY day, buid)"""

SNAPSHOT_DIFF = f"""
    WITH a AS (SELECT buid, {TRACKED_COLUMNS} FROM biz_info WHERE dw_beg_date <= '2019-02-28' AND '2019-02-28' < dw_end_date),
         b AS (SELECT buid, {TRACKED_COLUMNS} FROM biz_info WHERE dw_beg_date <= '2019-03-13' AND '2019-03-13' < dw_end_date)
    SELECT *, if(buid IN (SELECT buid FROM b), 'changed_from', 'removed') AS change_type FROM (FROM a EXCEPT FROM b)
    UNION ALL
    SELECT *, if(buid IN (SELECT buid FROM a), 'changed_to', 'added') FROM (FROM b EXCEPT FROM a)"""

ORDERS_WITH_VERSIONS = f"""
    SELECT id, o.buid, create_time, partner_code, industry_type, v.order_price AS version_price,
           dw_beg_date, dw_end_date
    FROM ({CURRENT_ORDERS}) o LEFT JOIN biz_info v
      ON v.buid = o.buid AND dw_beg_date <= CAST(create_time AS DATE) AND CAST(create_time AS DATE) < dw_end_date"""

ORDER_HISTORY = f"""
    WITH states AS (
            SELECT id, status, order_price, CAST(strptime(etl_time, '%Y%m%d') AS DATE) AS dw_beg_date
            FROM biz_order_ods WHERE id IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY id, etl_time ORDER BY update_time DESC, status DESC, order_price DESC) = 1),
         changes AS (
            FROM states WINDOW w AS (PARTITION BY id ORDER BY dw_beg_date)
            QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
                    OR order_price IS DISTINCT FROM lag(order_price) OVER w)
    SELECT *, lead(dw_beg_date, 1, {OPEN_END}) OVER (PARTITION BY id ORDER BY dw_beg_date) AS dw_end_date
    FROM changes"""
