"""Estimating effective marketplace fee rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.numbers import total
from packhouse.plans.stored import current_lines


def fee_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fee = rate × sale per marketplace and option by least squares, and estimate the missing fees.

    The slope through the origin is a ratio of two sums, so a single aggregation fits all the regressions.
    """
    sale = F.col("sale_amount").cast("double")
    fee = F.abs("platform_fee").cast("double")
    rate = F.try_divide(F.sum(sale * fee), F.sum(F.when(fee.isNotNull(), sale * sale)))
    return (
        current_lines(spark, data_dir)
        .filter(F.col("sale_amount") > 0)
        .groupBy("platform", "option_key")
        .agg(
            F.count(fee).alias("line_count"),
            rate.alias("fee_rate"),
            F.count_if(fee.isNull()).alias("missing_lines"),
            (rate * total(F.when(fee.isNull(), sale))).alias("estimated_fees"),
        )
        .filter(F.col("line_count") > 0)
    )
