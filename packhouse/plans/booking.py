"""Transform export lines into rows for the customer, order and delivery tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.keys import customer_key, delivery_key
from packhouse.functions.times import ship_date
from packhouse.marketplaces import MARKETPLACES
from packhouse.operators.cells import clean_cells
from packhouse.operators.joins import lookup_measured, prefilter_by_keys
from packhouse.operators.picks import first_per_key, deduplicate_sheet
from packhouse.plans.catalogue import Catalogue
from packhouse.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    CUSTOMER_FIELDS,
    DELIVERIES_SCHEMA,
    MONEY_TYPE,
    ORDERS_SCHEMA,
)
from packhouse.session import checkpoint

# A customer's natural key: mobile number (exact string match) and platform.
BUYER_KEY = ("customer_mobile", "platform")
BUYER_DETAIL_COLUMNS = tuple(name for name in CUSTOMER_FIELDS if name != "customer_key")

# Every order ships in a single delivery.
DELIVERY_ROUND = "1"


def first_purchases(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return one customer row per buyer, taking the details and ``also`` columns from their first line."""
    first_lines = first_per_key(
        lines.select(*ARRIVAL_ORDER_COLUMNS, *BUYER_DETAIL_COLUMNS, *also),
        BUYER_KEY,
        ARRIVAL_ORDER_COLUMNS,
    )
    return first_lines.withColumn("customer_key", customer_key()).select(
        *CUSTOMER_FIELDS, *also
    )


def filter_new_buyers(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop buyers whose platform and mobile number exactly match an existing customer."""
    return buyers.join(
        customers.select(*BUYER_KEY).distinct(), list(BUYER_KEY), "left_anti"
    ).select(*buyers.columns)


def new_customers(
    lines: DataFrame, customers: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the customers in ``lines`` that are not stored yet. Existing customers are never updated."""
    return filter_new_buyers(
        first_purchases(lines, also), prefilter_by_keys(customers, lines, *BUYER_KEY)
    )


def build_buyer_lookup(
    lines: DataFrame, customers: DataFrame, *value_columns: str
) -> DataFrame:
    """Return ``value_columns`` from the first row of each buyer in ``lines``, cleaned as the sheet is hand-edited."""
    cleaned = clean_cells(customers, [*BUYER_KEY, *value_columns])
    return deduplicate_sheet(
        prefilter_by_keys(cleaned, lines, *BUYER_KEY), BUYER_KEY, *value_columns
    )


def with_customer_key(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each line's customer_key. A stored key takes precedence even if its mobile number has been corrected.

    All other keys can be derived from the line itself, so only the corrected customers are joined.
    """
    corrected = build_buyer_lookup(lines, customers, "customer_key").filter(
        F.col("customer_key") != customer_key()
    )
    joined = lookup_measured(lines, corrected, *BUYER_KEY)
    return joined.withColumn("customer_key", F.coalesce("customer_key", customer_key()))


def find_key_conflicts(added_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ``added_customers`` whose key a hand-edited row also assigns to orders of another mobile number."""
    edited = clean_cells(customers, [*BUYER_KEY, "customer_key"]).filter(
        F.col("customer_key") != customer_key()
    )
    return checkpoint(
        added_customers.join(edited.select("customer_key"), "customer_key", "left_semi")
    )


def mark_premature(orders: DataFrame, added_customers: DataFrame) -> DataFrame:
    """Add is_premature to orders from several runs processed together. Both inputs need a ``run`` column.

    An order is premature if its key belongs to a conflicting customer (see ``find_key_conflicts``) who was added by
    a later run. It must not be matched to that customer.
    """
    joined = lookup_measured(
        orders,
        added_customers.selectExpr("customer_key", "run AS known_from"),
        "customer_key",
    )
    return joined.withColumn(
        "is_premature", F.expr("coalesce(run < known_from, false)")
    ).drop("run", "known_from")


def order_rows(
    lines: DataFrame,
    customers: DataFrame,
    catalogue: Catalogue,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return exactly one order row per line, with the line's ``also`` columns appended."""
    platform = F.col("platform")
    uses_catalogue_discount = platform.isin(
        [market.label for market in MARKETPLACES if market.discount_from_catalogue]
    )
    deducts_product_discount = platform.isin(
        [market.label for market in MARKETPLACES if market.payout_less_product_discount]
    )
    discount = F.when(uses_catalogue_discount, F.col("option_discount")).otherwise(
        F.col("discount_amount")
    )
    payout = F.col("settlement_amount") - F.when(
        deducts_product_discount, F.col("product_discount")
    ).otherwise(0)

    derived_columns = {
        "discount_amount": discount.cast(MONEY_TYPE),
        "settlement_amount": payout.try_cast(MONEY_TYPE),
        "total_weight": F.lit(""),
    }
    priced_lines = catalogue.with_product_discount(
        catalogue.with_option(lines)
    ).withColumns(derived_columns)
    return with_customer_key(priced_lines, customers).select(
        *ORDERS_SCHEMA.names, *also
    )


def delivery_rows(lines: DataFrame) -> DataFrame:
    """Return exactly one delivery row per line. Pickup date and freight are left for staff to fill in."""
    derived_columns = {
        "delivery_key": delivery_key(),
        "ship_date": ship_date(F.col("recorded_at")),
        "delivery_round": F.lit(DELIVERY_ROUND),
        **dict.fromkeys(("pickup_date", "freight_terms", "freight_amount"), F.lit("")),
    }
    return lines.withColumns(derived_columns).select(*DELIVERIES_SCHEMA.names)
