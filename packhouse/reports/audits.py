"""Data quality audits for store and catalogue errors that cause missing, overcounted or duplicate shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.functions.numbers import money_total, parse_number, total
from packhouse.functions.text import is_blank
from packhouse.operators.joins import (
    skew_join,
    lookup_measured,
    lookup_small,
    union_all,
)
from packhouse.operators.picks import last_recorded_at
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.stored import join_deliveries_to_orders
from packhouse.schemas import LINE_KEY, UPLOAD_KEY
from packhouse.session import spool
from packhouse.sources.tables import read_latest_batch, read_table


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order, delivery and matched rows per upload. A mismatch indicates a failed stage or a deleted row."""
    key_columns = ["recorded_at", *LINE_KEY]
    orders = read_table(spark, data_dir, "store_orders").selectExpr(
        *key_columns, "1 AS orders", "0 AS deliveries"
    )
    deliveries = read_table(spark, data_dir, "store_deliveries").selectExpr(
        *key_columns, "0 AS orders", "1 AS deliveries"
    )
    status = F.expr("""
        CASE WHEN order_rows = 0 THEN 'no_orders'
             WHEN delivery_rows = 0 THEN 'no_deliveries'
             WHEN paired_rows = order_rows AND paired_rows = delivery_rows THEN 'complete'
             ELSE 'partial' END
    """)
    return (
        orders.unionByName(deliveries)
        .groupBy(*key_columns)
        .agg(F.sum("orders").alias("orders"), F.sum("deliveries").alias("deliveries"))
        .groupBy(*UPLOAD_KEY)
        .agg(
            F.sum("orders").alias("order_rows"),
            F.sum("deliveries").alias("delivery_rows"),
            total(F.when(F.col("deliveries") > 0, F.col("orders"))).alias(
                "paired_rows"
            ),
        )
        .withColumn("status", status)
    )


def _with_duplicate_flag(sheet: DataFrame, *keys: str) -> DataFrame:
    """Add a ``repeated`` flag that is true when an earlier row of the sheet has the same keys."""
    first_rows = sheet.groupBy(*keys).agg(F.min("sheet_row").alias("first_row"))
    return lookup_small(sheet, first_rows, *keys).withColumn(
        "repeated", F.col("sheet_row") > F.col("first_row")
    )


def _with_key_found_flag(sheet: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Add a ``{key}_found`` flag that is true when the row's key exists in ``other``."""
    reference_keys = other.select(key, F.lit(True).alias(f"{key}_found")).distinct()
    return lookup_small(sheet, reference_keys, key).fillna(False, [f"{key}_found"])


def _find_violations(table_name: str, sheet: DataFrame, **checks: Column) -> DataFrame:
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return sheet.select(
        F.lit(table_name).alias("table_name"),
        "sheet_row",
        F.explode(violations).alias("problem"),
    )


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue violation: duplicate or orphaned keys, and invalid discounts, units or names."""
    catalogue = Catalogue(spark, data_dir)
    options = catalogue.options.filter("option_id != ''")
    option_skus = catalogue.option_skus
    skus = catalogue.skus
    option_violations = _find_violations(
        "product_options",
        _with_duplicate_flag(options, "option_id").transform(
            _with_key_found_flag, option_skus, "option_key"
        ),
        repeated_key=F.col("repeated"),
        bad_discount=parse_number("option_discount").isNull(),
        no_skus=~F.col("option_key_found"),
    )
    option_sku_violations = _find_violations(
        "option_skus",
        _with_duplicate_flag(option_skus, "option_key", "sku_key")
        .transform(_with_key_found_flag, options, "option_key")
        .transform(_with_key_found_flag, skus, "sku_key"),
        repeated_key=F.col("repeated"),
        unknown_option=~F.col("option_key_found"),
        unknown_sku=~F.col("sku_key_found"),
        bad_units=F.zeroifnull("sku_units") < 1,
    )
    sku_violations = _find_violations(
        "skus",
        _with_duplicate_flag(skus, "sku_key"),
        repeated_key=F.col("repeated"),
        blank_key=is_blank("sku_key"),
        blank_name=is_blank("sku_name"),
    )
    return union_all([option_violations, option_sku_violations, sku_violations])


def manifest_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery lines fully or partly excluded from their batch's manifest, with the first applicable reason.

    The reasons are 'no_order', 'no_sku', 'unnamed_sku' and 'no_customer'. For an unknown customer, a SKU is excluded
    only if no known customer receives it at the same address in the same batch.
    """
    catalogue = Catalogue(spark, data_dir)
    options = (
        catalogue.with_sku_name(catalogue.option_skus)
        .groupBy("option_key")
        .agg(
            F.bool_or(is_blank("sku_name")).alias("has_unnamed"),
            F.collect_set("sku_name").alias("sku_names"),
        )
    )
    customers = read_table(spark, data_dir, "store_customers").select(
        "customer_key", F.lit(True).alias("known")
    )
    orders = lookup_small(
        read_table(spark, data_dir, "store_orders"),
        customers.distinct(),
        "customer_key",
    )
    joined = join_deliveries_to_orders(
        read_table(spark, data_dir, "store_deliveries"),
        orders,
        "left",
        within=["recorded_at"],
    )
    reason = F.expr("""
        CASE WHEN option_key IS NULL THEN 'no_order'
             WHEN sku_names IS NULL THEN 'no_sku'
             WHEN has_unnamed THEN 'unnamed_sku' END AS reason
    """)
    line_columns = ["src_file", "src_row", "recorded_at", "order_key", "address"]
    lines = spool(
        lookup_small(joined, options, "option_key").select(
            *line_columns, reason, "known", "sku_names"
        )
    )

    items = lines.withColumn("sku_name", F.explode("sku_names"))
    join_keys = ["recorded_at", "address", "sku_name"]
    known_customer_items = items.filter("known").select(*join_keys).distinct()
    unmatched_items = skew_join(
        items.filter("known IS NULL AND reason IS NULL"),
        known_customer_items,
        *join_keys,
        how="left_anti",
    )
    no_customer_lines = unmatched_items.select(
        *line_columns, F.lit("no_customer").alias("reason")
    ).distinct()
    return (
        lines.filter("reason IS NOT NULL")
        .select(*line_columns, "reason")
        .unionByName(no_customer_lines)
    )


def order_match_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess units per SKU caused by joining on the order key alone instead of the full line key."""
    deliveries = read_table(spark, data_dir, "store_deliveries")
    delivery_counts = deliveries.groupBy("order_key", "recorded_at").agg(
        F.count("*").alias("copies")
    )
    orders = skew_join(
        read_table(spark, data_dir, "store_orders"),
        delivery_counts,
        "order_key",
        "recorded_at",
    )
    option_totals = (
        join_deliveries_to_orders(deliveries, orders, "right", within=["recorded_at"])
        .groupBy("option_key")
        .agg(
            total(F.when(F.col("ship_date").isNotNull(), F.col("order_qty"))).alias(
                "order_qty"
            ),
            total(F.col("order_qty") * F.col("copies")).alias("counted_qty"),
        )
    )
    return (
        Catalogue(spark, data_dir)
        .expand_to_skus(option_totals)
        .groupBy("sku_key")
        .agg(
            F.sum("sku_qty").alias("line_units"),
            F.sum(F.col("sku_units") * F.col("counted_qty")).alias("order_units"),
        )
        .withColumn("excess_units", F.col("order_units") - F.col("line_units"))
    )


def double_shipment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each upload in the latest batch, return the orders that an earlier upload already sent to packing."""
    deliveries = read_table(spark, data_dir, "store_deliveries")
    latest_order_keys = (
        read_latest_batch(spark, data_dir, "store_deliveries")
        .select("order_key")
        .distinct()
    )
    candidates = lookup_measured(
        deliveries, latest_order_keys, "order_key", how="left_semi"
    )

    # An address is new if and only if this is the order's first upload with that address.
    upload_key = F.struct(*UPLOAD_KEY)
    upload_addresses = spool(
        candidates.groupBy("order_key", *UPLOAD_KEY, "address").agg(
            F.count("*").alias("line_count"), F.min("ship_date").alias("ship_date")
        )
    )
    first_uploads = upload_addresses.groupBy("order_key", "address").agg(
        F.min(upload_key).alias("upload")
    )
    combined = upload_addresses.unionByName(
        first_uploads.selectExpr("order_key", "upload.*", "true AS debut"),
        allowMissingColumns=True,
    )

    # Aggregate earlier batches into one row per order with a null file, so the window spans only one batch's files.
    latest_batch_file = F.when(
        F.col("recorded_at") == last_recorded_at(deliveries), F.col("src_file")
    )
    preceding_window = (
        Window.partitionBy("order_key")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined.withColumn("file", latest_batch_file)
        .groupBy("order_key", "file")
        .agg(
            F.count_distinct(*UPLOAD_KEY).alias("uploads"),
            F.sum("line_count").alias("line_count"),
            F.min("ship_date").alias("ship_date"),
            F.bool_or(F.col("debut").isNotNull()).alias("new_address"),
        )
        .select(
            "order_key",
            F.col("file").alias("src_file"),
            "line_count",
            F.sum("uploads").over(preceding_window).alias("earlier_uploads"),
            F.min("ship_date").over(preceding_window).alias("first_ship_date"),
            "new_address",
        )
        .filter(F.col("earlier_uploads") > 0)
    )


def order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose line count, quantity or sales differ between their first and last upload.

    The parcel was packed from the first upload, while sales reports use the last.
    """
    measures = {
        "lines": F.count("*"),
        "quantity": total("order_qty"),
        "sales": money_total("sale_amount"),
    }
    upload_summary = F.struct(*UPLOAD_KEY, F.struct(*measures).alias("totals"))
    total_exprs = (
        f"{prefix}.totals.{name} AS {prefix}_{name}"
        for name in measures
        for prefix in ("first", "last")
    )
    return (
        read_table(spark, data_dir, "store_orders")
        .groupBy("order_key", *UPLOAD_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupBy("order_key")
        .agg(F.min(upload_summary).alias("first"), F.max(upload_summary).alias("last"))
        .filter("first.totals != last.totals")
        .selectExpr(
            "order_key",
            "first.recorded_at AS first_seen",
            "last.recorded_at AS last_seen",
            *total_exprs,
        )
    )
