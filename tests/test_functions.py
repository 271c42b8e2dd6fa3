from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packhouse.functions import keys, lists, text, times
from packhouse.operators.cells import clean_cells, parse_numbers


def assert_column_function(spark, function, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(text.WHITESPACE + "\u200bna019,+-.가", max_size=6),
        min_size=150,
        max_size=200,
    )
)
def test_cell_cleaning_and_number_parsing_match_python(spark, cells):
    cells = [
        *cells,
        " nan\u3000",
        "NaN",
        "01234",
        "9" * 14,
        "9" * 15,
        "1,2,3",
        "1e3",
        "１",
        "1000.0",
        "1\n,",
    ]
    df = spark.createDataFrame(
        [(cell, cell, cell) for cell in cells], "raw string, cell string, number string"
    )
    for raw, cell, number in parse_numbers(
        clean_cells(df, ["cell", "number"]), ["number"]
    ).collect():
        stripped = (raw or "").strip()
        assert cell == ("" if stripped == "nan" else stripped)
        number_text = cell.replace(",", "") or "0"
        assert number == (
            int(number_text) if re.fullmatch("[+-]?[0-9]{1,14}", number_text) else None
        )


def test_regex_and_trim_use_same_whitespace_characters(spark):
    characters_df = spark.createDataFrame(
        [(chr(code),) for code in range(0x3100)], "value string"
    )
    removed = characters_df.filter(text.normalize_address("value") == "").collect()
    assert sorted(row.value for row in removed) == sorted(text.WHITESPACE + ",")


def test_plain_text_leaves_double_space_after_removing_word(spark):
    message = "  Fresh \t 사과 BOX!! 🍎"
    assert_column_function(
        spark,
        text.plain_text,
        {message: "fresh  box", "Café": "caf", "nan": "nan", None: ""},
    )
    assert_column_function(
        spark,
        lambda value: text.plain_text(value, keep_hangul=True),
        {message: "fresh 사과 box", "ㅋㅋ": ""},
    )


def test_sort_code_takes_initials_without_symbols(spark):
    cases = {
        "사과\n배": "사배",
        "[특가]사과\n★ 배\n!!!": "특 ",
        "Apple\n3kg": "A3",
        "": "",
        None: "",
    }
    assert_column_function(spark, text.sort_code, cases)


def test_composite_keys_keep_separator_for_empty_parts(spark):
    assert_column_function(
        spark,
        lambda name: keys.option_id(F.lit("P2"), name),
        {"": "P2_", "소": "P2_소"},
    )
    assert_column_function(
        spark, lambda mobile: keys.customer_key(mobile, F.lit("쿠팡")), {"": "_쿠팡"}
    )
    assert_column_function(
        spark,
        lambda order_id: keys.delivery_key(keys.order_key(order_id, F.lit("11st"))),
        {"7": "배송_7_11st"},
    )


def test_ship_date_rolls_over_to_next_day_at_6pm(spark):
    cases = {
        datetime(2024, 12, 31, 17, 59, 59, 999_999): date(2024, 12, 31),
        datetime(2024, 12, 31, 18): date(2025, 1, 1),
        datetime(2024, 2, 28, 23): date(2024, 2, 29),
    }
    assert_column_function(spark, times.ship_date, cases, "timestamp_ntz")


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30, 5, 999_999), datetime(1969, 12, 31, 23, 59, 58, 5)],
)
def test_timestamp_truncation_uses_wall_clock_time(spark, moment):
    assert_column_function(
        spark,
        times.whole_second,
        {moment: moment.replace(microsecond=0)},
        "timestamp_ntz",
    )
    assert_column_function(
        spark,
        times.whole_hour,
        {moment: moment.replace(minute=0, second=0, microsecond=0)},
        "timestamp_ntz",
    )


def test_order_time_falls_back_to_recorded_time_for_invalid_timestamps(spark):
    recorded_at = datetime(2025, 1, 1)
    ordered_at = datetime(2024, 2, 29, 1, 2, 3)
    valid_cases = dict.fromkeys(
        ["2024-02-29 01:02:03", "2024/02/29 01:02:03", "2024.02/29 01:02:03"],
        ordered_at,
    )
    invalid_inputs = [
        "2023-02-29 01:02:03",
        "2024-02-29 01:02",
        " 2024-02-29 01:02:03",
        "2024-02-29T01:02:03",
    ]
    invalid_cases = dict.fromkeys(invalid_inputs, recorded_at)
    assert_column_function(
        spark,
        lambda value: times.order_time(value, times.timestamp_ntz_literal(recorded_at)),
        valid_cases | invalid_cases,
    )


def test_lists_are_sorted_by_first_field_regardless_of_row_order(spark):
    df = spark.createDataFrame(
        [(4, "c"), (2, "b"), (3, "a"), (1, "b"), (5, None)], "place int, value string"
    )
    values = lists.sorted_entries("place", "value")["value"]
    actual_df = df.repartition(3).select(
        lists.join_with_newlines(values), lists.join_distinct_with_newlines(values)
    )
    assert tuple(actual_df.first()) == ("b\nb\na\nc", "b\na\nc")
