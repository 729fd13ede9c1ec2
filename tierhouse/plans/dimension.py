"""The business dimension: each business's latest live order, enriched with attributes from the lookup tables.

One row per business is not guaranteed. Ties for the latest record and duplicate lookup keys cause join fan-out
instead of being resolved arbitrarily; `find_fanout_keys` reports the affected keys.

The ranking functions accept optional `required_keys` and return a null-filled row for each key with no records.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.business import industry_columns
from tierhouse.functions.predicates import non_blank, non_null
from tierhouse.operators.audit import find_duplicate_keys
from tierhouse.operators.history import END, OPEN_END
from tierhouse.operators.joins import inner_lookup, lookup
from tierhouse.operators.latest import get_latest_or_null, pivot_latest_values
from tierhouse.operators.rows import (
    DELETED,
    PERIOD,
    filter_not_deleted,
    union_with_label,
    union_by_name,
)
from tierhouse.plans.model import BUSINESS_KEY
from tierhouse.plans.orders import with_city, with_partner, with_price
from tierhouse.session import run_concurrently

# Maps each output column to its work-order attribute key.
ATTRIBUTE_KEYS = {
    "saas_product_type": "PM_HYSAAS",
    "term": "PM_TERM",
    "pay_mode": "PM_PAYMODE",
    "promo": "PM_PROMO",
}

# Columns selected from the industry lookup.
_INDUSTRY_COLUMNS = {"_industry": "industry_type", "industry_name": "industry_name"}

# Columns selected from the site lookup. Names that collide with order columns are prefixed.
_SITE_COLUMNS = {
    **{
        f"site_{name}": name
        for name in ("create_time", "audit_time", "status", "case_id")
    },
    **{
        name: name
        for name in ("site_url", "order_type", "second_status", "staff_audit_time")
    },
    **{name: name for name in ("info_audit_status", "info_audit_time", "del_time")},
}

# The dimension's columns, in the order that downstream consumers expect.
COLUMNS = """
    buid sms_id version_type area_code city_name partner_code industry_type industry_name fix_industry_type
    package_type order_price intersect_user saas_product_type product_access_number bte_custname bte_telephone
    bte_custaddr cust_name bte_cust_name bus_tel bill_tel company_addr cust_addr link_tel link_name site_url
    lng lat source is_sentive cust_id crmcustid recept_channel complete complete_time create_time status
    case_id audit_time delete_time remark site_create_time site_audit_time site_status typt_hy_status
    order_type site_case_id second_status staff_audit_time info_audit_status info_audit_time del_time
    dw_end_date
""".split()


class LookupTables(NamedTuple):
    """Lookup tables used to enrich orders when building the dimension."""

    city: DataFrame
    item_price: DataFrame
    industry: DataFrame
    site: DataFrame
    site_del: DataFrame
    work_job: DataFrame
    work_job_del: DataFrame
    order_attr: DataFrame


def get_latest_industries(
    industry: DataFrame, required_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest non-blank industry classification per business, with its one-letter class."""
    latest_df = get_latest_or_null(
        industry.filter(non_blank("buid", "industry_id")),
        BUSINESS_KEY,
        ["modify_time", "id"],
        required_keys,
    )
    columns = industry_columns("industry_id", "industry_name")
    return latest_df.select(
        "buid", *(column.alias(name) for name, column in columns.items())
    )


def get_latest_sites(
    site: DataFrame, site_del: DataFrame, required_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest paid site per business, live or deleted. On a tie, prefer the live row if it was reviewed."""
    paid_sites = (
        union_by_name(site, site_del)
        .filter(F.col("edition") != 0)
        .drop(PERIOD, DELETED)
    )
    return get_latest_or_null(
        paid_sites,
        BUSINESS_KEY,
        ["modify_time", "id", "info_audit_status", "del_time"],
        required_keys,
    )


def get_business_work_jobs(work_job: DataFrame, work_job_del: DataFrame) -> DataFrame:
    """Union live and deleted work jobs, keeping those with a non-blank business key."""
    return (
        union_by_name(work_job, work_job_del)
        .filter(non_blank("buid"))
        .drop(PERIOD, DELETED)
    )


def get_latest_work_jobs(
    jobs: DataFrame, required_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest `get_business_work_jobs` row per business. On a tie, prefer the deleted row."""
    return get_latest_or_null(
        jobs, BUSINESS_KEY, ["modify_time", "id", "del_time"], required_keys
    )


def get_latest_products(
    order_attr: DataFrame, required_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest non-deleted value of the SaaS product attribute per work order."""
    product_attrs = filter_not_deleted(order_attr).filter(
        F.col("attr_key") == ATTRIBUTE_KEYS["saas_product_type"]
    )
    latest_df = get_latest_or_null(
        product_attrs, ["order_id"], ["create_time", "id"], required_keys
    )
    return latest_df.select(
        "order_id", F.col("attr_value").alias("saas_product_type"), "id", "create_time"
    )


def pivot_attributes(order_attr: DataFrame) -> DataFrame:
    """Pivot to one row per work order, with a column for each attribute's latest non-deleted value."""
    pivot_columns = pivot_latest_values(
        "attr_key", "attr_value", ["create_time", "id"], ATTRIBUTE_KEYS
    )
    valid_attrs = filter_not_deleted(order_attr).filter(non_null("order_id"))
    return valid_attrs.groupBy("order_id").agg(
        *pivot_columns, F.count("*").alias("attr_rows")
    )


def _enrich_orders(orders_with_industry: DataFrame, item_price: DataFrame) -> DataFrame:
    """Derive the final industry columns and add the price and partner columns."""
    df = orders_with_industry.withColumns(
        industry_columns("_industry", "industry_name")
    ).drop("_industry")
    return with_partner(with_price(df, item_price))


def build_business_core(
    latest_orders: DataFrame, industry: DataFrame, item_price: DataFrame
) -> DataFrame:
    """Build the dimension's order, industry, price and partner columns, for consumers that only need distinct rows.

    Skips the other lookups and deduplicates the industries, since either would only add duplicate rows.
    """
    industries = get_latest_industries(industry).distinct()
    return _enrich_orders(
        lookup(latest_orders, "buid", industries, "buid", _INDUSTRY_COLUMNS), item_price
    )


def build_business_dimension(
    latest_orders: DataFrame,
    tables: LookupTables,
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the business dimension. `latest_orders` should be materialised, as its keys are scanned separately.

    Lookup tables that grow over time are ranked, then inner joined so that tied rows for one key can be spread across
    tasks. `stage` may materialise each ranked table first, which keeps the plan small and gives the planner its true size.
    The ranked tables are joined to the order keys first, so the wide order rows go through one join instead of four.
    """
    work_order_ids = latest_orders.select(F.col("sps_orderid").alias("order_id"))
    ranking_tasks = [
        lambda: stage(get_latest_industries(tables.industry, latest_orders)),
        lambda: stage(get_latest_sites(tables.site, tables.site_del, latest_orders)),
        lambda: stage(
            get_latest_work_jobs(
                get_business_work_jobs(tables.work_job, tables.work_job_del),
                latest_orders,
            )
        ),
        lambda: stage(get_latest_products(tables.order_attr, work_order_ids)),
    ]
    industries, sites, jobs, products = run_concurrently(
        latest_orders.sparkSession, ranking_tasks
    )

    join_keys = ["buid", "sps_orderid"]
    lookup_df = latest_orders.select(join_keys).distinct()
    lookup_df = inner_lookup(
        lookup_df,
        "sps_orderid",
        products,
        "order_id",
        {"saas_product_type": "saas_product_type"},
    )
    lookup_df = inner_lookup(
        lookup_df, "buid", jobs, "buid", {"typt_hy_status": "status"}
    )
    lookup_df = inner_lookup(lookup_df, "buid", industries, "buid", _INDUSTRY_COLUMNS)
    lookup_df = inner_lookup(lookup_df, "buid", sites, "buid", _SITE_COLUMNS)
    lookup_columns = {name: name for name in lookup_df.drop(*join_keys).columns}
    composite_key = {"_keys": F.struct(*join_keys)}
    enriched_df = inner_lookup(
        latest_orders.withColumns(composite_key),
        "_keys",
        lookup_df.withColumns(composite_key),
        "_keys",
        lookup_columns,
    )
    enriched_df = with_city(_enrich_orders(enriched_df, tables.item_price), tables.city)
    constant_columns = {
        "intersect_user": F.lit(0),
        "delete_time": F.lit(None).cast("timestamp_ntz"),
        END: F.lit(OPEN_END),
    }
    return (
        enriched_df.fillna("", ["site_url"])
        .withColumns(constant_columns)
        .select(*COLUMNS)
    )


def find_fanout_keys(latest_orders: DataFrame, tables: LookupTables) -> DataFrame:
    """Find duplicate keys in the dimension's inputs, where one row per key is expected."""
    jobs = get_business_work_jobs(tables.work_job, tables.work_job_del)
    duplicates_by_input = {
        "latest_live_order": find_duplicate_keys(latest_orders, "buid"),
        "latest_industry": find_duplicate_keys(
            get_latest_industries(tables.industry), "buid"
        ),
        "latest_site": find_duplicate_keys(
            get_latest_sites(tables.site, tables.site_del), "buid"
        ),
        "latest_work_job": find_duplicate_keys(get_latest_work_jobs(jobs), "buid"),
        "latest_saas_attribute": find_duplicate_keys(
            get_latest_products(tables.order_attr), "order_id"
        ),
        "city": find_duplicate_keys(tables.city, "area_code"),
        "item_price": find_duplicate_keys(tables.item_price, "sale_item_code"),
    }
    return union_with_label("input_name", duplicates_by_input)
