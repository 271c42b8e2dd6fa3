"""The shipping manifest: what to pack for each address.

Lines are exploded into *items*, one per SKU of the ordered option. Items are aggregated by address and SKU name,
and aggregates with the same shipping label are merged into one manifest row. An address therefore gets several rows
when its SKUs come from different sets of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.lists import (
    join_distinct_with_newlines,
    join_with_newlines,
    sorted_distinct_entries,
    sorted_entries,
)
from packhouse.functions.numbers import sku_quantity, total
from packhouse.functions.text import sort_code
from packhouse.operators.cells import fill_missing_cells
from packhouse.operators.grouping import aggregate
from packhouse.operators.joins import skew_join, count_and_find_hot_keys, union_all
from packhouse.operators.ordering import concat_per_partition
from packhouse.operators.tally import MetricsCollector
from packhouse.plans.booking import DELIVERY_ROUND
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.stored import (
    read_latest_deliveries_and_orders,
    join_deliveries_to_orders,
    with_customer,
)
from packhouse.schemas import LABEL_COLUMNS, MANIFEST_SCHEMA
from packhouse.session import LINE_CODEC, spool, compute_task_count
from packhouse.sources.tables import read_table

# The label lists every distinct value of these columns. They also define the sort order of lines.
LISTED = ("delivery_key", "order_key", "order_id")

# If deliveries to the same address conflict in one of these columns, the maximum value is printed.
DELIVERY_DETAIL_COLUMNS = (
    "recipient_name",
    "recipient_mobile",
    "recipient_tel",
    "freight_terms",
    "message",
    "ship_date",
)

# Items grow to many times their shuffle size during aggregation, so tasks are sized by line count, not by bytes.
LINES_PER_TASK = 100_000


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer struct and replace platform with the customer's platform.

    Both are null for unknown customers and for orders flagged by ``mark_premature``.
    """
    joined = with_customer(
        orders.drop("platform"),
        customers,
        "customer_name",
        "customer_mobile",
        "platform",
    )
    if "is_premature" in orders.columns:
        joined = joined.withColumn(
            "platform", F.when(~F.col("is_premature"), F.col("platform"))
        )
    buyer = F.struct("customer_key", "customer_name", "customer_mobile")
    return joined.withColumn("buyer", F.when(F.col("platform").isNotNull(), buyer))


def explode_line_items(lines: DataFrame) -> DataFrame:
    """Explode each line's contents into one row per item, with a 0-based item_number, sku_name and sku_qty."""
    items = lines.select("*", F.posexplode("contents").alias("item_number", "item"))
    return items.withColumns(
        {"sku_name": F.col("item.sku_name"), "sku_qty": sku_quantity("item.sku_units")}
    )


def _aggregate_items(
    items: DataFrame, group_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    buyer_with_sort_key = F.when(F.col("buyer").isNotNull(), F.struct(*LISTED, "buyer"))
    return aggregate(
        items,
        group_columns,
        F.sum("sku_qty").alias("sku_qty"),
        F.count_if(F.col("item_number") == 0).alias("line_count"),
        F.min(F.struct(*LISTED, "customer_key"))["customer_key"].alias("customer_key"),
        F.min(buyer_with_sort_key)["buyer"].alias("buyer"),
        *(F.max(name).alias(name) for name in (*DELIVERY_DETAIL_COLUMNS, "platform")),
        *extra_aggs,
    )


def _aggregate_non_depot_items(
    items: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    sums = _aggregate_items(
        items, group_columns, sorted_distinct_entries(*LISTED).alias("orders")
    )
    return sums.withColumns(
        {name: join_distinct_with_newlines(F.col(f"orders.{name}")) for name in LISTED}
    ).drop("orders")


def build_depot_list_slices(
    items: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return each group's three ``LISTED`` lists as slices, deduplicated, sorted and concatenated in parallel."""
    exploded_entry = F.posexplode(F.array(*LISTED)).alias("list", "entry")
    entries = items.select(
        F.struct(*group_columns).alias("sum"),
        F.struct(*LISTED).alias("place"),
        exploded_entry,
    )
    first_occurrences = aggregate(
        entries, ["sum", "list", "entry"], F.min("place").alias("place")
    )
    return concat_per_partition(first_occurrences, ["sum", "list"], "place", "entry")


def _aggregate_depot_items(items: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    def concat_slices(list_index: int) -> Column:
        slices = F.collect_list(
            F.when(F.col("list") == list_index, F.struct("slice", "text"))
        )
        return join_with_newlines(F.sort_array(slices)["text"]).alias(
            LISTED[list_index]
        )

    label_lists = (
        build_depot_list_slices(items, group_columns)
        .groupBy("sum")
        .agg(*map(concat_slices, range(len(LISTED))))
    )
    return (
        label_lists.hint("merge")
        .join(
            _aggregate_items(items, group_columns).withColumn(
                "sum", F.struct(*group_columns)
            ),
            "sum",
        )
        .drop("sum")
    )


def _aggregate_by_address_type(
    items: DataFrame, deliveries: DataFrame, per: Sequence[str] = ()
) -> list[DataFrame]:
    """Return aggregates with label columns for regular addresses and, separately, any depots. No address is in both.

    Non-depot items are shuffled once, by address and before aggregation, because a partial aggregate is larger than
    the one or two items it covers. ``list_per_label`` needs no further shuffle unless the results are unioned first.
    """
    group_columns = [*per, "address", "sku_name"]
    address_hash = F.xxhash64(*per, "address")
    required_columns = [
        *group_columns,
        *LISTED,
        *DELIVERY_DETAIL_COLUMNS,
        "customer_key",
        "buyer",
        "platform",
        "sku_qty",
        "item_number",
    ]
    line_count, depot_hashes = count_and_find_hot_keys(deliveries, address_hash)
    items = items.select(required_columns)
    depot_sums = []
    if depot_hashes:
        items = spool(items, codec=LINE_CODEC)
        is_depot = address_hash.isin(depot_hashes)
        items, depot_sums = items.filter(~is_depot), [
            _aggregate_depot_items(items.filter(is_depot), group_columns)
        ]
    partition_args = (
        [compute_task_count(items.sparkSession, line_count, LINES_PER_TASK)]
        if line_count > LINES_PER_TASK
        else []
    )
    sums_by_type = [
        _aggregate_non_depot_items(
            items.repartition(*partition_args, *per, "address"), group_columns
        ),
        *depot_sums,
    ]
    label_exprs = {
        name: F.col(f"buyer.{name}") for name in ("customer_name", "customer_mobile")
    }
    label_exprs["delivery_round"] = F.lit(DELIVERY_ROUND)
    return [
        sums.withColumns(label_exprs).select(
            *per, *LABEL_COLUMNS, "sku_name", "sku_qty", "line_count"
        )
        for sums in sums_by_type
    ]


def aggregate_by_address(
    items: DataFrame, deliveries: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate items by address and SKU name, and compute each group's label columns.

    A regular address's orders are collected and sorted in one task. A *depot*, an address that is a hot key in the
    items' ``deliveries``, has too many for that, so its final task only concatenates precomputed list slices.
    """
    return union_all(_aggregate_by_address_type(items, deliveries, per))


def list_per_label(sums: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge aggregates that share a label into one manifest row, dropping those with no known customer.

    The label's lists can be very long, so they are compared by their SHA-256 digests.
    """
    digests = F.concat(*(F.sha2(name, 256) for name in LISTED))
    manifest_rows = aggregate(
        sums.filter(F.col("platform").isNotNull()).withColumn("digests", digests),
        [*per, "digests", *(name for name in LABEL_COLUMNS if name not in LISTED)],
        sorted_entries("sku_name", "sku_qty", descending=True).alias("skus"),
        *(F.any_value(name).alias(name) for name in LISTED),
    )
    sku_lists = (
        join_with_newlines(F.col(f"skus.{name}")).alias(f"{name}s")
        for name in ("sku_name", "sku_qty")
    )
    return fill_missing_cells(
        manifest_rows.select(*per, *LABEL_COLUMNS, *sku_lists),
        set(MANIFEST_SCHEMA.names) - {"ship_date"},
    )


def build_manifest(
    deliveries: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    catalogue: Catalogue,
    per: Sequence[str] = (),
    dropped: MetricsCollector | None = None,
) -> DataFrame:
    """Build the manifest for the given delivery and order rows.

    Args:
        per: Columns that identify a batch. They come first in the result, and rows are never merged across batches.
        dropped: Collects counts of dropped lines: no_order, no_sku and no_customer. Each line is counted once,
            based on its first SKU if only some of its SKUs have a known customer at the address.
    """
    lines = catalogue.with_contents(
        join_deliveries_to_orders(
            deliveries, with_buyer(orders, customers), "left", within=per
        )
    )
    if dropped:
        has_order = F.col("order_id").isNotNull()
        no_sku = has_order & F.col("contents").isNull()
        lines = dropped.watch(
            lines, no_order=F.count_if(~has_order), no_sku=F.count_if(no_sku)
        )
    sums_by_type = _aggregate_by_address_type(
        explode_line_items(lines), deliveries, per
    )
    if dropped:
        no_customer = total(F.when(F.col("platform").isNull(), F.col("line_count")))
        sums_by_type = [
            dropped.watch(sums, no_customer=no_customer) for sums in sums_by_type
        ]
    return union_all(list_per_label(sums, per) for sums in sums_by_type)


def build_manifest_by_order(
    deliveries: DataFrame, orders: DataFrame, customers: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Build the manifest equivalent to a many-to-many join of delivery and order rows on order_key.

    An order with n delivery rows has its quantities counted n times. The n * n pairs are never materialized: each
    side is pre-aggregated per order, and quantities are multiplied by the number of delivery rows.
    """
    detail_aggs = (F.max(name).alias(name) for name in DELIVERY_DETAIL_COLUMNS)
    delivery_groups = aggregate(
        deliveries,
        ["order_key", "delivery_key", "address"],
        F.count("*").alias("copies"),
        *detail_aggs,
    )
    order_items = (
        explode_line_items(catalogue.with_contents(with_buyer(orders, customers)))
        .groupBy("order_key", "order_id", "sku_name")
        .agg(
            F.sum("sku_qty").alias("sku_qty"),
            F.max("platform").alias("platform"),
            *(
                F.min(name).alias(name)
                for name in ("item_number", "customer_key", "buyer")
            ),
        )
    )
    items = skew_join(
        delivery_groups, order_items, "order_key", how="inner"
    ).withColumn("sku_qty", F.col("sku_qty") * F.col("copies"))
    return union_all(map(list_per_label, _aggregate_by_address_type(items, deliveries)))


def build_latest_manifest(
    spark: SparkSession, data_dir: str, dropped: MetricsCollector | None = None
) -> DataFrame:
    """Build the manifest for the store's latest batch."""
    customers = read_table(spark, data_dir, "store_customers")
    return build_manifest(
        *read_latest_deliveries_and_orders(spark, data_dir),
        customers,
        Catalogue(spark, data_dir),
        dropped=dropped,
    )


def shipping_manifest_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest for legacy tables without line positions, joining on order key only.

    This intentionally overcounts multi-line orders to reproduce the manifests generated from those tables.
    """
    customers = read_table(spark, data_dir, "store_customers")
    return build_manifest_by_order(
        *read_latest_deliveries_and_orders(spark, data_dir),
        customers,
        Catalogue(spark, data_dir),
    )


def manifest_sort_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest rows with a sort code of SKU initials, so similar parcels are packed together."""
    code = sort_code("sku_names").alias("sort_code")
    return build_latest_manifest(spark, data_dir).select(
        "address", "delivery_key", "sku_names", code
    )
