"""The business-listing service's rules for editions, partners, prices and industry classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.predicates import ColumnOrName, as_column

# The service's fixed codes and prices.
BASIC_EDITION = 0
BASIC_EDITION_PARTNER = "ht"
PARTNER_NAME_LIMIT = 20
PRICE_TIERS = (30, 58, 128, 238, 518)
DEFAULT_PRICE = 30
OTHER_INDUSTRY = "Z"
OTHER_INDUSTRY_NAME = "【Z】其他"
ITEM_CODE_LEVELS = 4


def version_flag(edition: ColumnOrName) -> Column:
    """Return 0 for the basic edition and 1 for any other value, including null."""
    return (~as_column(edition).eqNullSafe(BASIC_EDITION)).cast("int")


def partner_code(edition: ColumnOrName, partner_name: ColumnOrName) -> Column:
    """Return the lowercased partner name, or an empty string if it is too long.

    The basic edition always maps to `BASIC_EDITION_PARTNER`.
    """
    # The UNICODE collation makes case conversion independent of the JVM locale.
    lowercase_name = F.lower(F.collate(partner_name, "UNICODE")).cast("string")
    return (
        F.when(as_column(edition) == BASIC_EDITION, BASIC_EDITION_PARTNER)
        .when(F.length(partner_name) >= PARTNER_NAME_LIMIT, "")
        .otherwise(lowercase_name)
    )


def industry_class(industry_id: ColumnOrName) -> Column:
    """Return the first character of the industry ID if it is A-Z, otherwise `OTHER_INDUSTRY`."""
    first_char = F.substring(industry_id, 1, 1)
    return F.when(first_char.between("A", "Z"), first_char).otherwise(OTHER_INDUSTRY)


def industry_columns(
    industry_id: ColumnOrName, industry_name: ColumnOrName
) -> dict[str, Column]:
    """Build the dimension's three industry columns, defaulting nulls to the 'other' industry."""
    return {
        "industry_type": F.coalesce(industry_id, F.lit(OTHER_INDUSTRY)),
        "industry_name": F.coalesce(industry_name, F.lit(OTHER_INDUSTRY_NAME)),
        "fix_industry_type": industry_class(industry_id),
    }


def pad_item_code(code: ColumnOrName) -> Column:
    """Pad codes with two or three hyphen-separated levels to four using '-1'. Leave other codes unchanged."""
    num_levels = F.size(F.split(code, "-", -1))
    num_missing = F.when(
        num_levels.between(2, ITEM_CODE_LEVELS), ITEM_CODE_LEVELS - num_levels
    ).otherwise(0)
    return F.concat(code, F.repeat(F.lit("-1"), num_missing))


def resolve_price(order_price: ColumnOrName, list_price: ColumnOrName) -> Column:
    """Return the order price if it matches a price tier, falling back to the list price, then the default."""
    order_price = as_column(order_price)
    return F.coalesce(
        F.when(order_price.isin(*PRICE_TIERS), order_price),
        list_price,
        F.lit(DEFAULT_PRICE),
    )


def package_label(price: ColumnOrName) -> Column:
    """Format a price as a string, adding one leading zero if it is below 100: '05', '058', '1288'."""
    price = as_column(price)
    return F.concat(F.when(price < 100, "0").otherwise(""), price.cast("string"))
