"""Marts and reports over the orders, the dimension and its history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import Grain, to_period
from tierhouse.functions.predicates import non_blank, non_null
from tierhouse.functions.times import elapsed_seconds
from tierhouse.operators.coverage import count_keys_by_day
from tierhouse.operators.history import is_open, valid_on
from tierhouse.operators.latest import top_k_ranks_per_key
from tierhouse.operators.rows import PERIOD, STAT_TIME
from tierhouse.plans.model import BUSINESS_KEY


def price_total() -> Column:
    """Return the sum of non-null order prices, or 0 if there are none."""
    return F.coalesce(F.sum("order_price"), F.lit(0)).alias("price_total")


def completion_seconds() -> Column:
    """Return the seconds from order creation to completion, or null if unknown or negative."""
    return elapsed_seconds("create_time", "complete_time")


def compute_area_statistics(raw_orders: DataFrame) -> DataFrame:
    """Compute the order row count, distinct business count and total price per period and area."""
    return raw_orders.groupBy(F.col(PERIOD).alias(STAT_TIME), "area_code").agg(
        F.count("*").alias("order_rows"),
        F.count_distinct(F.nullif("buid", F.lit(""))).alias("business_count"),
        price_total(),
    )


def compute_stage_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count at each stage and the mean completion time per creation month and sales channel."""
    return (
        orders.filter(non_null("create_time"))
        .groupBy(
            to_period("create_time", Grain.MONTH).alias(STAT_TIME), "recept_channel"
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.count("recept_time").alias("accepted_rows"),
            F.count("construct_time").alias("constructed_rows"),
            F.count("complete_time").alias("completed_rows"),
            F.count("audit_time").alias("audited_rows"),
            F.avg(completion_seconds()).alias("mean_complete_seconds"),
        )
    )


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders per creation day and status."""
    dated_orders = orders.filter(non_null("create_time"))
    return dated_orders.groupBy(
        to_period("create_time").alias(STAT_TIME), "status"
    ).agg(F.count("*").alias("order_rows"))


def product_mix(dimension: DataFrame) -> DataFrame:
    """Count dimension rows and distinct businesses per city, package, SaaS product and work-job status."""
    return dimension.groupBy(
        "city_name", "package_type", "saas_product_type", "typt_hy_status"
    ).agg(
        F.count("*").alias("dimension_rows"),
        F.count_distinct("buid").alias("business_count"),
    )


def compute_revenue_rollup(dimension: DataFrame) -> DataFrame:
    """Roll up business counts and prices by city, industry class and package, with subtotals and a grand total.

    `group_level` is the number of columns a row is grouped by, which distinguishes a subtotal from a null city.
    """
    rollup_columns = ["city_name", "fix_industry_type", "package_type"]
    group_level = F.lit(len(rollup_columns)) - F.bit_count(F.grouping_id())
    return (
        dimension.select("buid", *rollup_columns, "order_price")
        .distinct()
        .rollup(*rollup_columns)
        .agg(
            group_level.alias("group_level"),
            F.count_distinct("buid").alias("business_count"),
            price_total(),
        )
        .select("group_level", *rollup_columns, "business_count", "price_total")
    )


def count_active_businesses(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the businesses with a valid history version per day and area."""
    counts = count_keys_by_day(
        history, BUSINESS_KEY, ["area_code"], start_date, end_date
    )
    return counts.select(
        to_period("day").alias(STAT_TIME),
        "area_code",
        F.col("key_count").alias("business_count"),
    )


def compute_business_movement(
    history: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Count the businesses gained, lost, upgraded and downgraded between consecutive month ends."""
    prices = history.groupBy("buid").agg(
        *(
            F.max(F.when(valid_on(day), F.col("order_price"))).alias(
                f"price_{day:%Y%m%d}"
            )
            for day in month_ends
        )
    )

    def build_movement_struct(opening_day: date, closing_day: date) -> Column:
        opening_price = F.col(f"price_{opening_day:%Y%m%d}")
        closing_price = F.col(f"price_{closing_day:%Y%m%d}")
        return F.struct(
            F.lit(f"{closing_day:%Y%m}").alias(STAT_TIME),
            F.count(opening_price).alias("opening_count"),
            F.count_if(opening_price.isNull() & closing_price.isNotNull()).alias(
                "gained_count"
            ),
            F.count_if(opening_price.isNotNull() & closing_price.isNull()).alias(
                "lost_count"
            ),
            F.count_if(closing_price > opening_price).alias("upgraded_count"),
            F.count_if(closing_price < opening_price).alias("downgraded_count"),
            F.count(closing_price).alias("closing_count"),
        )

    monthly_movements = F.array(
        *(build_movement_struct(*days) for days in pairwise(month_ends))
    )
    return prices.agg(monthly_movements.alias("_months")).select(F.inline("_months"))


def get_top_partners(history: DataFrame, max_rank: int) -> DataFrame:
    """Rank each area's partners by active business count and return those ranked up to `max_rank`."""
    counts = (
        history.filter(is_open() & non_blank("partner_code"))
        .groupBy("area_code", "partner_code")
        .agg(F.count_distinct("buid").alias("business_count"))
    )
    return top_k_ranks_per_key(
        counts, ["area_code"], "business_count", max_rank, "partner_rank"
    )
