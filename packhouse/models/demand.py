"""Forecasting daily demand per SKU."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.plans.stored import days_before_latest_batch
from packhouse.reports.sales import daily_sku_units
from packhouse.session import spool

HORIZON_DAYS = 14

# Half-life of the exponential weights for a SKU's demand level, so the level tracks seasonal changes.
HALF_LIFE_DAYS = 14

# Half-life for the weekday profile, which is pooled over all SKUs and changes slowly.
PROFILE_HALF_LIFE_DAYS = 91

# Longer gaps between order dates, such as those caused by an outlier date, count as non-trading days.
MAX_GAP_DAYS = 28


def _weekday_profile(history: DataFrame) -> tuple[list[float], float]:
    """Return the weighted mean units for each ``age % 7``, and the decayed sum of those means over all trading days."""
    units_by_age = dict(
        history.groupBy("age").agg(F.zeroifnull(F.sum("units"))).collect()
    )
    ages = [
        age
        for later, earlier in pairwise([0, *sorted(units_by_age)])
        for age in range(
            later + 1 if later == 0 or earlier - later <= MAX_GAP_DAYS else earlier,
            earlier + 1,
        )
    ]
    weighted_sums, weights = [0.0] * 7, [0.0] * 7
    for age in ages:
        weight = 0.5 ** (age / PROFILE_HALF_LIFE_DAYS)
        weighted_sums[age % 7] += weight * units_by_age.get(age, 0)
        weights[age % 7] += weight
    profile = [1.0] * 7
    if ages[:7] == list(range(1, 8)) and max(weighted_sums) > 0:
        profile = [
            max(total, 0) / weight for total, weight in zip(weighted_sums, weights)
        ]
    return profile, sum(
        0.5 ** (age / HALF_LIFE_DAYS) * profile[age % 7] for age in ages
    )


def forecast(daily_units: DataFrame, age: Column) -> DataFrame:
    """Forecast (sku_key, order_date, units) rows from a cut-off date onwards, training only on earlier days.

    ``age`` is the number of days from a row's date to the cut-off. A forecast is the SKU's exponentially
    weighted level times the weekday's factor. Trading days without a row count as 0.
    """
    daily_units = spool(daily_units.withColumn("age", age))
    history = daily_units.filter(F.col("age") > 0)
    profile, exposure = _weekday_profile(history)
    levels = history.groupBy("sku_key").agg(
        F.sum(F.col("units") * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)).alias(
            "decayed_units"
        ),
        F.max(F.date_add("order_date", "age")).alias("cut_off"),
    )
    forecast_units = (
        F.greatest("decayed_units", F.lit(0.0))
        / exposure
        * F.lit(profile)[F.pmod(-F.col("ahead"), 7)]
    )
    forecasts = levels.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    ).select(
        "sku_key",
        F.date_add("cut_off", "ahead").alias("order_date"),
        forecast_units.alias("forecast_units"),
    )
    return forecasts.join(
        daily_units.filter(F.col("age") <= 0), ["sku_key", "order_date"], "left"
    ).selectExpr(
        "sku_key",
        "order_date AS forecast_date",
        "coalesce(units, 0) AS actual_units",
        "forecast_units",
    )


def sku_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per SKU for the last two weeks of stored data."""
    age = days_before_latest_batch(spark, data_dir, "order_date") - HORIZON_DAYS
    return forecast(daily_sku_units(spark, data_dir), age)
