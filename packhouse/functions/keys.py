"""String join keys. Key components must be cleaned values, which are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.marketplaces import MARKETPLACES


def customer_key(
    mobile: Column | str = "customer_mobile", platform: Column | str = "platform"
) -> Column:
    """Build '{mobile}_{platform}'. All buyers without a phone number share one key per platform."""
    return F.concat_ws("_", mobile, platform)


def order_key(
    order_id: Column | str = "order_id", platform: Column | str = "platform"
) -> Column:
    """Build '{order_id}_{platform}', since order IDs are only unique within a marketplace."""
    return F.concat_ws("_", order_id, platform)


def delivery_key(order_key_col: Column | str = "order_key") -> Column:
    """Build '배송_{order_key}'."""
    return F.concat(F.lit("배송_"), order_key_col)


def option_id(
    product_id: Column | str = "product_id", option_name: Column | str = "option_name"
) -> Column:
    """Build '{product_id}_{option_name}'. A product without options keeps the trailing '_'."""
    return F.concat_ws("_", product_id, option_name)


def marketplace_name(platform: Column) -> Column:
    """Map a marketplace label to its path-safe short name, or null if the label is unknown."""
    return F.create_map(
        *(
            F.lit(text)
            for market in MARKETPLACES
            for text in (market.label, market.name)
        )
    )[platform]
