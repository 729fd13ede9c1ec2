"""Queries for the business dimension and each of its inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.rows import PERIOD
from tierhouse.plans import dimension, orders
from tierhouse.plans.model import open_tables
from tierhouse.queries.common import (
    load_latest_orders,
    load_lookup_tables,
    create_warehouse,
    overwrite_table,
)
from tierhouse.sources.scratch import materialize, temporary_folder


def biz_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each business's latest live order, enriched with city, price, industry, site, work job and product."""
    warehouse = create_warehouse(spark, folder)
    with temporary_folder(spark) as temp_dir:
        materialize_fn = partial(materialize, within=temp_dir)
        dimension_df = dimension.build_business_dimension(
            materialize_fn(load_latest_orders(warehouse.inputs)),
            load_lookup_tables(warehouse.inputs),
            materialize_fn,
        )
        return overwrite_table(warehouse, "staging.business", dimension_df)


def dimension_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranking ties and duplicate lookup keys that can cause join fan-out in the dimension."""
    tables = open_tables(spark, folder)
    return dimension.find_fanout_keys(
        load_latest_orders(tables), load_lookup_tables(tables)
    )


def latest_live_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's latest order, excluding orders superseded by a later decommissioning."""
    latest_orders = load_latest_orders(open_tables(spark, folder))
    return latest_orders.select(
        "buid", "id", "sps_orderid", "edition", "status", "complete_time", PERIOD
    )


def latest_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's latest industry classification and its one-letter class."""
    return dimension.get_latest_industries(open_tables(spark, folder)["industry"])


def latest_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's latest site record, whether live or deleted."""
    tables = open_tables(spark, folder)
    return dimension.get_latest_sites(tables["site"], tables["site_del"])


def latest_work_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's latest work job, whether live or deleted."""
    tables = open_tables(spark, folder)
    return dimension.get_latest_work_jobs(
        dimension.get_business_work_jobs(tables["work_job"], tables["work_job_del"])
    )


def latest_saas_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest live SaaS product attribute for each work order."""
    return dimension.get_latest_products(open_tables(spark, folder)["order_attr"])


def order_attributes_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the attribute log to one row per work order, with the latest live value of each attribute."""
    return dimension.pivot_attributes(open_tables(spark, folder)["order_attr"])


def order_package_price(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each order row's price and package label from its price tier, the price list or the default."""
    tables = open_tables(spark, folder)
    priced_orders = orders.with_price(tables["biz_order_ods"], tables["item_price"])
    return priced_orders.select(
        "id", PERIOD, "item_code", "order_price", "package_type"
    )


def order_partner_and_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row's city name, version flag and normalised partner code."""
    tables = open_tables(spark, folder)
    enriched_orders = orders.with_partner(
        orders.with_city(tables["biz_order_ods"], tables["city"])
    )
    return enriched_orders.select(
        "id", PERIOD, "area_code", "city_name", "version_type", "partner_code"
    )
