"""Jobs that run one ingest stage for one marketplace.

Each job appends the marketplace's pending export to a copy of one store table, and returns the rows it added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.jobs.ingest import dry_run_batch
from packhouse.marketplaces import ALWAYS, AUCTION, COUPANG, ELEVEN, NAVER, Marketplace
from packhouse.plans.lines import read_lines


def book_customers(
    spark: SparkSession, data_dir: str, marketplace: Marketplace
) -> DataFrame:
    batch = dry_run_batch(spark, data_dir, marketplace.name)
    batch.add_customers(read_lines(spark, data_dir, [marketplace]))
    return batch.store.customers.batch(batch.batch_id).drop("sheet_row")


def book_orders(
    spark: SparkSession, data_dir: str, marketplace: Marketplace
) -> DataFrame:
    batch = dry_run_batch(spark, data_dir, marketplace.name)
    batch.add_orders(read_lines(spark, data_dir, [marketplace]))
    return batch.store.orders.batch(batch.batch_id)


def book_deliveries(
    spark: SparkSession, data_dir: str, marketplace: Marketplace
) -> DataFrame:
    batch = dry_run_batch(spark, data_dir, marketplace.name)
    batch.add_deliveries(read_lines(spark, data_dir, [marketplace]))
    return batch.store.deliveries.batch(batch.batch_id)


def eleven_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buyers whose mobile number is not yet stored for 11st."""
    return book_customers(spark, data_dir, ELEVEN)


def eleven_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 11st order lines. The discount is the sum of the seller's basic and extra discounts."""
    return book_orders(spark, data_dir, ELEVEN)


def eleven_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 11st deliveries. The export has one pair of phone numbers, used for both buyer and recipient."""
    return book_deliveries(spark, data_dir, ELEVEN)


def naver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buyers whose mobile number is not yet stored for Naver."""
    return book_customers(spark, data_dir, NAVER)


def naver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Naver order lines, computing the sale amount and fee and looking up the discount in the catalogue."""
    return book_orders(spark, data_dir, NAVER)


def naver_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Naver deliveries, including the selected delivery method."""
    return book_deliveries(spark, data_dir, NAVER)


def coupang_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buyers whose mobile number is not yet stored for Coupang."""
    return book_customers(spark, data_dir, COUPANG)


def coupang_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Coupang order lines, computing the fee and payout from the agreed rate and the catalogue's discounts."""
    return book_orders(spark, data_dir, COUPANG)


def coupang_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Coupang deliveries."""
    return book_deliveries(spark, data_dir, COUPANG)


def always_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recipients whose mobile number is not yet stored for Always. Its exports do not identify buyers."""
    return book_customers(spark, data_dir, ALWAYS)


def always_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Always order lines. The discount includes both coupons, and there is no fee."""
    return book_orders(spark, data_dir, ALWAYS)


def always_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Always deliveries, using the building's door code as the delivery message."""
    return book_deliveries(spark, data_dir, ALWAYS)


def auction_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buyers whose mobile number is not yet stored for Auction and Gmarket."""
    return book_customers(spark, data_dir, AUCTION)


def auction_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Auction and Gmarket order lines. The discount includes both coupons and the member discount."""
    return book_orders(spark, data_dir, AUCTION)


def auction_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Auction and Gmarket deliveries."""
    return book_deliveries(spark, data_dir, AUCTION)
