"""DuckDB reference queries for the detail table loads."""

from tierhouse.queries.common_sql import (
    CURRENT_ORDERS,
    table_after_append,
    landed_rows,
    table_after_upsert,
    orders_as_of,
    ready_periods,
)

_TIME_COLUMNS = {"work_job": "modify_time", "order_attr": "create_time"}

MERGED_ORDERS = f"SELECT *, 0 AS record_is_delete FROM ({orders_as_of('20190313')})"

ORDER_LOG = (
    "SELECT *, 0 AS record_is_delete FROM biz_order_ods WHERE etl_time <= '20190313'"
)

REBUILT_ORDERS = f"SELECT *, 0 AS record_is_delete FROM ({CURRENT_ORDERS})"

REPLAYED_ORDERS = f"""
    WITH delta AS (FROM biz_order_ods WHERE etl_time = '20190206')
    SELECT id, buid, order_price, status, update_time, etl_time, 0 AS record_is_delete FROM (
        FROM delta
        UNION ALL
        FROM ({CURRENT_ORDERS}) a WHERE etl_time <> '20190206' AND NOT EXISTS (FROM delta b WHERE b.id = a.id))"""

MERGED_WORK_JOBS = table_after_upsert(
    "work_job", f"FROM ({ready_periods('work_job')}) WHERE period = '20190313'"
)

WORK_JOB_CHANGES = f"""
    SELECT * EXCLUDE (old), count(*) FILTER (old) AS copies_before, count(*) FILTER (NOT old) AS copies_after
    FROM (SELECT *, true AS old FROM work_job UNION ALL SELECT *, false FROM ({MERGED_WORK_JOBS}))
    GROUP BY ALL HAVING copies_before <> copies_after"""


def _detail_after_load(table: str, delete_condition: str) -> str:
    """Build SQL that adds period 20190313 (`delta`) and drops existing rows (`a`) matching `delete_condition`."""
    return f"""
        WITH delta AS (SELECT *, 0 AS record_is_delete FROM ({landed_rows(table)}) WHERE etl_time = '20190313')
        FROM delta
        UNION ALL
        FROM {table} a WHERE '20190313' NOT IN ({ready_periods(table)}) OR NOT ({delete_condition})"""


APPENDED_ATTRIBUTES = _detail_after_load("order_attr", "etl_time = '20190313'")

MERGED_ATTRIBUTES = _detail_after_load(
    "order_attr",
    """EXISTS (FROM delta b WHERE b.order_id = a.order_id AND b.attr_key = a.attr_key)
       OR ((order_id IS NULL OR attr_key IS NULL) AND etl_time = '20190313')""",
)

_NORMALIZED_BUID = "translate(trim({}.buid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

SUPERSEDED_WORK_JOBS = _detail_after_load(
    "work_job",
    f"""etl_time = '20190313' OR EXISTS (
        FROM delta b WHERE {_NORMALIZED_BUID.format("a")} = {_NORMALIZED_BUID.format("b")} AND {_NORMALIZED_BUID.format("b")} <> ''
                       AND a.modify_time <= b.modify_time)""",
)


def _catalog_contents(period: str) -> str:
    period_queries = {
        feed: f"FROM ({ready_periods(feed)}) WHERE period BETWEEN '20190313' AND '{period}'"
        for feed in _TIME_COLUMNS
    }
    table_queries = {
        (
            "ods",
            feed,
        ): f"FROM ({landed_rows(feed)}) WHERE etl_time IN ({period_queries[feed]})"
        for feed in _TIME_COLUMNS
    }
    table_queries["dwd", "work_job"] = table_after_upsert(
        "work_job", period_queries["work_job"]
    )
    table_queries["dwd", "order_attr"] = table_after_append(
        "order_attr", period_queries["order_attr"]
    )
    return " UNION ALL ".join(
        f"""SELECT '{period}' AS loaded_period, '{layer}' AS layer, '{table}' AS table_name, etl_time,
                   count(*) AS row_count, count(DISTINCT id) AS id_count, max({_TIME_COLUMNS[table]}) AS latest_time
            FROM ({query}) GROUP BY etl_time"""
        for (layer, table), query in table_queries.items()
    )


CATALOG_CONTENTS = (
    f"{_catalog_contents('20190313')} UNION ALL {_catalog_contents('20190314')}"
)
