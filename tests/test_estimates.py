"""Test approximate queries against exact values and models against held-out data."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from packhouse import expected
from packhouse.models.demand import forecast
from packhouse.models.recommendations import recommend
from packhouse.queries import QUERIES
from tests.support.tables import connect_duckdb, collect_sorted_tuples, write_tables

# Current order lines, with age as the number of days from the order date to the latest batch.
LINES_WITH_AGE_SQL = f"""(
    SELECT *, (SELECT max(recorded_at)::DATE FROM store_orders) - order_date AS age
    FROM ({expected.sql("current_lines")})
)"""


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, statement):
    return connect_duckdb(data_dir).execute(statement).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_approx_reach_is_within_tolerance_at_every_grouping_level(spark, data_dir):
    reference_sql = f"""
        SELECT ['both', 'platform', 'month', 'total'][1 + grouping(platform, order_month)],
            coalesce(platform, 'all'), coalesce(order_month, 'all'),
            count(*), count(DISTINCT nullif(customer_key, '')), count(DISTINCT order_key)
        FROM ({expected.sql("timed_orders")})
        GROUP BY CUBE (platform, order_month)
    """
    expected_counts = {
        row[:4]: (approx_count(row[4]), approx_count(row[5]))
        for row in select(data_dir, reference_sql)
    }
    assert {
        row[:4]: row[4:]
        for row in collect_sorted_tuples(QUERIES["approx_reach"](spark, data_dir))
    } == expected_counts


def test_export_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    reference_sql = f"""
        SELECT platform, column_name, count(*), count(*) FILTER (cell = ''), max(length(cell)),
            count(DISTINCT nullif(cell, ''))
        FROM ({expected.sql("export_cells")})
        GROUP BY ALL
    """
    expected_profile = {
        row[:2]: (*row[2:5], approx_count(row[5]))
        for row in select(data_dir, reference_sql)
    }
    actual_profile = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            QUERIES["approx_export_profile"](spark, data_dir)
        )
    }
    assert len(actual_profile) == 98
    assert actual_profile == (
        expected_profile or dict.fromkeys(actual_profile, (0, 0, 0, 0))
    )


def test_quantiles_are_order_values_within_rank_tolerance(spark, data_dir):
    order_totals_sql = f"SELECT platform, sum(sale_amount) AS total FROM {LINES_WITH_AGE_SQL} GROUP BY platform, order_key"
    sorted_totals_sql = f"SELECT platform, list(total ORDER BY total) FROM ({order_totals_sql}) WHERE total IS NOT NULL GROUP BY 1"
    totals = dict(select(data_dir, sorted_totals_sql))
    quantiles = collect_sorted_tuples(
        QUERIES["approx_order_value_quantiles"](spark, data_dir)
    )
    assert len(quantiles) == 5 * len(totals)
    for platform, percentile, count, value in quantiles:
        min_rank = bisect_left(totals[platform], value) + 1
        max_rank = bisect_right(totals[platform], value)
        tolerance = count / 1000 + 1
        assert count == len(totals[platform])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_addresses_against_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    addresses = select(data_dir, "SELECT address FROM store_deliveries")
    normalized = {address: re.sub(r"[\s,]", "", address) for (address,) in addresses}
    trigrams = {
        address: {text[i : i + 3] for i in range(len(text) - 2)}
        for address, text in normalized.items()
        if len(text) > 2
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    expected_pairs = {pair for pair in pairs if pair[2] >= 0.8}
    actual_pairs = collect_sorted_tuples(QUERIES["similar_addresses"](spark, data_dir))
    missed_scores = [
        similarity for *_, similarity in expected_pairs - set(actual_pairs)
    ]
    assert len(actual_pairs) + len(missed_scores) == len(expected_pairs)
    assert 1 not in missed_scores
    assert len(missed_scores) <= 0.05 * sum(
        similarity < 1 for *_, similarity in expected_pairs
    )


def test_forecast_outperforms_four_week_mean(spark, data_dir, large_dir):
    ((cutoff,),) = select(
        data_dir, "SELECT max(recorded_at)::DATE - 14 FROM store_orders"
    )
    units = Counter(
        {row[:2]: row[2] for row in select(data_dir, expected.sql("sku_demand_trend"))}
    )
    skus = {sku for sku, day in units if day < cutoff}
    baseline_means = {
        sku: sum(units[sku, cutoff - timedelta(age)] for age in range(1, 29)) / 28
        for sku in skus
    }
    forecast_keys = [
        (sku, cutoff + timedelta(offset)) for sku in skus for offset in range(14)
    ]

    forecasts = collect_sorted_tuples(QUERIES["sku_demand_forecast"](spark, data_dir))
    assert sorted(row[:3] for row in forecasts) == sorted(
        (*key, units[key]) for key in forecast_keys
    )
    assert all(0 <= row[3] < np.inf for row in forecasts)
    if data_dir == large_dir:
        squared_error = sum(
            (actual - predicted) ** 2 for _, _, actual, predicted in forecasts
        )
        assert squared_error < 0.95 * sum(
            (actual - baseline_means[sku]) ** 2 for sku, _, actual, _ in forecasts
        )


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    cutoff = date(2024, 6, 3)
    weekly_pattern = [10, 8, 6, 4, 0, 2, 12]
    history = [
        ("S1", cutoff + timedelta(day), weekly_pattern[day % 7])
        for day in range(-45, 0)
        if weekly_pattern[day % 7]
    ]
    daily_df = spark.createDataFrame(
        [*history, ("S1", cutoff, 5000)], "sku_key string, order_date date, units long"
    )
    forecasts = (
        forecast(daily_df, F.datediff(F.lit(cutoff), "order_date"))
        .orderBy("forecast_date")
        .collect()
    )
    assert [row.forecast_units for row in forecasts] == pytest.approx(
        weekly_pattern * 2
    )


def test_repeat_purchase_scores_rank_returning_customers_higher(
    spark, data_dir, large_dir
):
    reference_sql = f"""
        SELECT customer_key, count(DISTINCT order_key) FILTER (age > 28) AS past, bool_or(age BETWEEN 1 AND 28)
        FROM {LINES_WITH_AGE_SQL} WHERE customer_key <> '' GROUP BY 1 HAVING past > 0
    """
    rows = collect_sorted_tuples(QUERIES["repeat_purchase_scores"](spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(select(data_dir, reference_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    if data_dir == large_dir:
        positive_ranks = pd.Series([row[3] for row in rows]).rank()[
            [row[2] for row in rows]
        ]
        roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(rows) - len(positive_ranks)
        )
        assert roc_auc > 0.85


def test_segments_explain_most_of_the_variance(spark, data_dir):
    reference_sql = f"SELECT customer_key, recency_days, order_count, spend FROM ({expected.sql('customer_value')})"
    rows = collect_sorted_tuples(QUERIES["customer_segments"](spark, data_dir))
    assert sorted(row[:4] for row in rows) == sorted(select(data_dir, reference_sql))
    if rows:
        log_features = pd.DataFrame(
            np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
        )
        scaled_features = (
            (log_features - log_features.mean()) / log_features.std(ddof=0)
        ).fillna(0)
        segments = np.array([row[4] for row in rows])
        within_cluster_sse = (
            (
                (scaled_features - scaled_features.groupby(segments).transform("mean"))
                ** 2
            )
            .to_numpy()
            .sum()
        )
        assert set(segments) <= set(range(5))
        assert within_cluster_sse <= 0.4 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize("days", [["01", "01"], ["01", "01", "05"]])
def test_fewer_distinct_customers_than_segments(spark, tmp_path, days):
    orders = [
        {
            "customer_key": f"c{i}",
            "order_key": f"o{i}",
            "ordered_at": f"2024-12-{day} 10:00:00",
        }
        for i, day in enumerate(days)
    ]
    segments_df = QUERIES["customer_segments"](
        spark, write_tables(tmp_path, store_orders=orders)
    )
    assignments = set(collect_sorted_tuples(segments_df, "recency_days", "segment"))
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(days))
    )


def test_recommendations_exclude_purchased_skus_and_outperform_popularity_baseline(
    spark, data_dir, large_dir
):
    purchases_sql = f"""
        SELECT customer_key, sku_key, max(age) > 28 FROM {LINES_WITH_AGE_SQL} JOIN option_skus USING (option_key)
        WHERE customer_key <> '' AND sku_key IS NOT NULL GROUP BY ALL
    """
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recommendations = defaultdict(dict)
    for customer, sku, before_cutoff in select(data_dir, purchases_sql):
        (train_skus if before_cutoff else holdout_skus)[customer].add(sku)
    for customer, position, sku in QUERIES["sku_recommendations"](
        spark, data_dir
    ).collect():
        recommendations[customer][sku] = position
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    assert recommendations.keys() <= train_skus.keys()
    hits = baseline_hits = 0
    for customer, skus in train_skus.items():
        eligible = [sku for sku in best_sellers if sku not in skus]
        assert recommendations[customer].keys() <= set(eligible)
        assert sorted(recommendations[customer].values()) == list(
            range(1, len(eligible[:5]) + 1)
        )
        hits += not holdout_skus[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout_skus[customer].isdisjoint(eligible[:5])
    if data_dir == large_dir:
        assert hits > 2 * baseline_hits


@pytest.mark.parametrize("joins", ["many_partitions", "nothing_is_small"])
def test_recommendations_are_ranked_by_random_walk_probability(request, spark, joins):
    request.getfixturevalue(joins)
    skus = ["", "🍊", *"abcdefghijkl"]
    skus_by_customer = {
        str(n): {skus[n * n % 14], skus[n % 5], skus[n % 3 and n % 11]}
        for n in range(40)
    }
    skus_by_customer |= {"agent": set(skus), "loner": {"rare"}}
    baskets_by_sku = {
        sku: [basket for basket in skus_by_customer.values() if sku in basket]
        for sku in [*skus, "rare"]
    }
    expected_rows = []
    for customer, purchased_skus in skus_by_customer.items():
        scores = Counter()
        for sku in purchased_skus:
            for basket in baskets_by_sku[sku]:
                scores.update(
                    dict.fromkeys(
                        basket, Fraction(1, len(baskets_by_sku[sku]) * len(basket))
                    )
                )
        ranked = sorted(
            baskets_by_sku.keys() - purchased_skus,
            key=lambda sku: (-scores[sku], -len(baskets_by_sku[sku]), sku),
        )
        expected_rows += [
            (customer, position, sku) for position, sku in enumerate(ranked[:5], 1)
        ]

    purchases = [
        (customer, sku)
        for customer, purchased_skus in skus_by_customer.items()
        for sku in purchased_skus
    ]
    actual_df = recommend(
        spark.createDataFrame(
            purchases + purchases[:9], "customer_key string, sku_key string"
        )
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected_rows)


def test_phoneless_orders_are_grouped_by_name_with_address_or_landline(spark, tmp_path):
    lines = [
        ("1", "_쿠팡", "Kim", "", "", "A road 1"),
        ("2", "_옥션", "Kim ", "", "02-1", "A road, 1"),
        ("3", "_옥션", "Kim", "nan", "021", "new home"),
        ("4", "_쿠팡", "Lee", "", "", "A road 1"),
        ("5", "_쿠팡", "Kim", "", "", "elsewhere"),
        ("6", "_쿠팡", "", "", "", ""),
        ("7", "010-1_쿠팡", "Kim", "0101", "", "new home"),
        ("8", "010-1_쿠팡", "Lee", "010-2", "", "A road 1"),
    ]
    recipient_columns = (
        "recipient_name",
        "recipient_mobile",
        "recipient_tel",
        "address",
    )
    order_without_delivery = ("9", "_쿠팡")
    orders = [
        {"order_key": key, "customer_key": customer_key, "platform": customer_key[-2:]}
        for key, customer_key, *_ in [*lines, order_without_delivery]
    ]
    data_dir = write_tables(
        tmp_path,
        store_orders=orders,
        store_deliveries=[
            {"order_key": line[0], **dict(zip(recipient_columns, line[2:]))}
            for line in lines
        ],
        store_customers=[{"customer_key": "010-1_쿠팡", "customer_mobile": "010-1"}],
    )
    resolved_df = QUERIES["split_phoneless_customers"](spark, data_dir)
    assert collect_sorted_tuples(
        resolved_df, "order_key", "person_key", "person_orders", "likely_mobile"
    ) == [
        *((key, "1", 3, "0101") for key in "123"),
        *((key, key, 1, None) for key in "4569"),
    ]


def test_entity_resolution_recovers_identities_without_mobile_numbers(
    spark, tmp_path, sample_dir
):
    orders = pq.read_table(f"{sample_dir}/store_orders.parquet").to_pylist()
    deliveries = pq.read_table(f"{sample_dir}/store_deliveries.parquet").to_pylist()
    buyer_phones = {
        row["order_key"]: re.sub(r"\D", "", row["customer_key"].partition("_")[0])
        for row in orders
    }
    # The ground-truth identity is (phone, name), because 11st also uses the buyer's phone for gift recipients.
    identities = {
        row["order_key"]: (
            re.sub(r"\D", "", row["recipient_mobile"]),
            row["recipient_name"],
        )
        for row in deliveries
    }
    identities = {
        key: identity
        for key, identity in identities.items()
        if identity[0] and identity[0] == buyer_phones.get(key)
    }
    data_dir = write_tables(
        tmp_path,
        store_orders=[
            row | {"customer_key": f"_{row['platform']}"}
            for row in orders
            if row["order_key"] in identities
        ],
        store_deliveries=[row | {"recipient_mobile": ""} for row in deliveries],
    )
    predicted = dict(
        collect_sorted_tuples(
            QUERIES["split_phoneless_customers"](spark, data_dir),
            "order_key",
            "person_key",
        )
    )

    # B-cubed precision and recall: compare each order's predicted cluster with its ground-truth cluster.
    predicted_sizes = Counter(predicted.values())
    true_sizes = Counter(identities.values())
    overlap_sizes = Counter((predicted[key], identities[key]) for key in identities)
    assert (
        np.mean(
            [
                overlap_sizes[predicted[key], identities[key]]
                / predicted_sizes[predicted[key]]
                for key in identities
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                overlap_sizes[predicted[key], identities[key]]
                / true_sizes[identities[key]]
                for key in identities
            ]
        )
        > 0.9
    )


def test_quantiles_preserve_decimal_precision_for_large_values(spark, tmp_path):
    amount = Decimal("12345678901234.5678")
    data_dir = write_tables(tmp_path, store_orders=[{"sale_amount": amount}])
    assert (
        collect_sorted_tuples(
            QUERIES["approx_order_value_quantiles"](spark, data_dir), "order_value"
        )
        == [(amount,)] * 5
    )


def compute_forecasts(spark, rows):
    """Return the first seven daily forecasts for SKU 'a', given (sku_key, age, units) rows."""
    cutoff = date(2024, 12, 2)
    dated_rows = [
        (sku, cutoff - timedelta(days=age), units) for sku, age, units in rows
    ]
    daily_df = spark.createDataFrame(
        dated_rows, "sku_key STRING, order_date DATE, units BIGINT"
    )
    forecast_df = (
        forecast(daily_df, F.datediff(F.lit(cutoff), "order_date"))
        .where("sku_key = 'a'")
        .orderBy("forecast_date")
    )
    return [row.forecast_units for row in forecast_df.take(7)]


def test_outlier_date_does_not_bias_forecast_with_short_history(spark):
    assert compute_forecasts(
        spark, [*(("a", age, 10) for age in range(1, 15)), ("b", 8500, 1)]
    ) == pytest.approx([10] * 7)


def test_weekday_profile_uses_full_history(spark):
    forecasts = compute_forecasts(
        spark,
        [
            ("a", age, 100 if age > 200 and age % 7 == 0 else 10)
            for age in range(1, 400)
        ],
    )
    assert forecasts[0] > 2 * max(forecasts[1:])
