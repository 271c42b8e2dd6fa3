"""Customer entity resolution, household grouping and referral reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.keys import customer_key
from packhouse.functions.text import extract_digits, normalize_address
from packhouse.functions.times import order_time
from packhouse.operators.cells import clean_cells
from packhouse.operators.graphs import group_by_shared_attribute, find_roots
from packhouse.operators.joins import skew_join, lookup_small
from packhouse.operators.picks import deduplicate_sheet
from packhouse.plans.stored import join_deliveries_to_orders
from packhouse.session import spool
from packhouse.sources.tables import read_table


def _read_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer_key with its mobile number's digits as ``phone``, or '' if there are none."""
    customers = read_table(spark, data_dir, "store_customers")
    return deduplicate_sheet(
        customers, ["customer_key"], extract_digits("customer_mobile").alias("phone")
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys across marketplaces into households: connected components of shared phones and addresses.

    Only home addresses count, meaning those where the recipient's phone is the customer's own. This excludes gifts.
    """
    customers = spool(_read_customer_phones(spark, data_dir))
    # Customer keys that share a phone form one graph node, identified by the minimum key.
    phone_nodes = (
        customers.filter("phone != ''")
        .groupBy("phone")
        .agg(F.min("customer_key").alias("node"))
    )
    nodes = spool(
        skew_join(customers, phone_nodes, "phone").withColumn(
            "node", F.coalesce("node", "customer_key")
        )
    )

    delivery_addresses = (
        join_deliveries_to_orders(
            read_table(spark, data_dir, "store_deliveries"),
            read_table(spark, data_dir, "store_orders"),
        )
        .select(
            "customer_key",
            extract_digits("recipient_mobile").alias("phone"),
            normalize_address("address").alias("trait"),
        )
        .filter("phone != '' AND trait != ''")
        .distinct()
    )
    home_addresses = skew_join(
        delivery_addresses, nodes, "customer_key", "phone", how="inner"
    ).select("node", "trait")

    clustered = skew_join(nodes, group_by_shared_attribute(home_addresses), "node")
    members = clustered.select(
        "customer_key", F.coalesce("root", "node").alias("household_key")
    )
    household_sizes = members.groupBy("household_key").agg(
        F.count("*").alias("members")
    )
    return skew_join(members, household_sizes, "household_key").select(
        "customer_key", "household_key", "members"
    )


def gift_referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build referral chains, linking each buyer to the sender of their first gift if it predates their first order.

    A referrer's first order is always strictly earlier than the referred buyer's, so the graph is a forest.
    """
    orders = read_table(spark, data_dir, "store_orders").withColumn(
        "order_time", order_time()
    )
    orders_with_phone = lookup_small(
        orders,
        _read_customer_phones(spark, data_dir).filter("phone != ''"),
        "customer_key",
        how="inner",
    )
    lines = join_deliveries_to_orders(
        read_table(spark, data_dir, "store_deliveries"), orders_with_phone, "right"
    )

    # Each line emits one event for its buyer and, if it is a gift, another for its recipient.
    recipient = F.nullif(extract_digits("recipient_mobile"), "phone")
    events = F.array(
        F.struct(
            F.col("phone").alias("person"), F.lit(None).cast("string").alias("giver")
        ),
        F.struct(recipient.alias("person"), F.col("phone").alias("giver")),
    )
    is_gift = F.col("giver").isNotNull()
    buyers = spool(
        lines.select("order_time", F.inline(events))
        .filter("person != ''")
        .groupBy("person")
        .agg(
            F.min(F.when(~is_gift, F.col("order_time"))).alias("first_order"),
            F.min(F.when(is_gift, F.struct("order_time", "giver"))).alias("present"),
        )
        .filter("first_order IS NOT NULL")
        .selectExpr(
            "person",
            "first_order",
            "if(present.order_time < first_order, present.giver, NULL) AS referrer",
        )
    )
    chains = find_roots(
        buyers.filter("referrer IS NOT NULL").selectExpr(
            "person AS node", "referrer AS parent"
        )
    )
    return buyers.join(
        chains.withColumnRenamed("node", "person"), "person", "left"
    ).selectExpr(
        "person",
        "first_order",
        "referrer",
        "coalesce(root, person) AS root",
        "int(coalesce(steps, 0)) AS generation",
    )


def _recipient_match_keys() -> Column:
    """Build a recipient's match keys: mobile number, and name combined with landline, address or postal code.

    Name or location alone is insufficient, because unrelated people share names and family members share locations.
    """

    def build_match_key(key_type: str, *parts: Column) -> Column:
        return F.concat(
            F.lit(key_type),
            *(F.concat(F.lit("\n"), F.nullif(part, F.lit(""))) for part in parts),
        )

    locations = {
        "tel": extract_digits("recipient_tel"),
        "home": normalize_address("address"),
        "postal code": F.ltrim(extract_digits("postal_code"), F.lit("0")),
    }
    name_keys = (
        build_match_key(key_type, F.col("recipient_name"), value)
        for key_type, value in locations.items()
    )
    return F.array_compact(
        F.array(
            build_match_key("mobile", extract_digits("recipient_mobile")), *name_keys
        )
    )


def _build_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recipient match key for lines whose customer phone is blank or equals the recipient's.

    ``phone`` is null for the former, and order_key and customer_key are null for the latter.
    """
    orders = lookup_small(
        read_table(spark, data_dir, "store_orders"),
        _read_customer_phones(spark, data_dir),
        "customer_key",
    )
    lines = clean_cells(
        join_deliveries_to_orders(
            read_table(spark, data_dir, "store_deliveries"), orders, "right"
        ),
        ["recipient_name"],
    )
    is_phone_missing = F.col("customer_key") == customer_key(mobile=F.lit(""))
    is_self_purchase = F.nullif("phone", F.lit("")) == extract_digits(
        "recipient_mobile"
    )
    return lines.filter(is_phone_missing | is_self_purchase).select(
        *(
            F.when(is_phone_missing, F.col(name)).alias(name)
            for name in ("order_key", "customer_key")
        ),
        F.when(~is_phone_missing, F.col("phone")).alias("phone"),
        F.explode_outer(_recipient_match_keys()).alias("trait"),
    )


def split_phoneless_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the distinct people whose orders share one customer key because their phone was blank.

    Returns one row per such order. Orders whose recipients share a mobile, or a name plus a landline or location,
    resolve to one person across marketplaces; person_key is that person's minimum order_key. likely_mobile is set
    when the same keys match exactly one customer with a phone who has ordered for themselves.
    """
    match_records = spool(_build_match_records(spark, data_dir))
    phoneless_records = match_records.filter("phone IS NULL").withColumn(
        "node", F.col("order_key")
    )
    components = group_by_shared_attribute(
        phoneless_records.filter("trait IS NOT NULL").select("node", "trait")
    )
    clustered = skew_join(phoneless_records, components, "node").withColumn(
        "person_key", F.coalesce("root", "node")
    )

    candidate_phones = (
        match_records.filter("phone IS NOT NULL")
        .groupBy("trait")
        .agg(
            F.min("phone").alias("least_phone"), F.max("phone").alias("greatest_phone")
        )
    )
    unique_phone = F.when(
        F.min("least_phone") == F.max("greatest_phone"), F.min("least_phone")
    )
    people = (
        skew_join(clustered, candidate_phones, "trait")
        .groupBy("person_key")
        .agg(
            F.count_distinct("order_key").alias("person_orders"),
            unique_phone.alias("likely_mobile"),
        )
    )
    orders = clustered.select("order_key", "customer_key", "person_key").distinct()
    return skew_join(orders, people, "person_key").select(
        *orders.columns, "person_orders", "likely_mobile"
    )
