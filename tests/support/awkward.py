"""Small synthetic edge-case tables with deliberate key collisions, tied timestamps and dirty data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from packhouse.marketplaces import MARKETPLACES
from packhouse.schemas import AMOUNT_COLUMNS

LABELS = [market.label for market in MARKETPLACES]
MISSING = [None, "", "nan", " nan\t", "\u3000"]
# U+FF21 sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    "",
    "nan",
    "Kim",
    "김가",
    " 이나 ",
    "Ａ",
    "🍊",
    'say "hi",\r\nthen\\',
    "İK é\x1f\u200b!",
    "007",
]
PHONES = [
    "010-1",
    "0101",
    "010-1\xa0",
    "010-2",
    "010-3",
    "010-4",
    "010-5",
    "010-6",
    "010-7",
    "",
    "none",
]
ADDRESSES = [
    "A road 1",
    "A road, 1",
    "Aroad 1",
    "B road 2",
    "가로 3",
    "D 4",
    "E 5",
    "",
    " ",
    ",",
    "nan",
]
NUMBERS = [
    "1",
    "2",
    "1,500",
    " -20\n",
    "+3",
    "007",
    ",",
    "99999999999999",
    "100000000000000",
    "3000.0",
    "2개",
    "-",
    "５",
]
ORDER_IDS = ["1", "9", "10", "100", *map(str, range(20, 34))]
OPTION_KEYS = ["O1", "O2", "O3", "O4", "O5", "O6", "O7", ""]
SKU_KEYS = ["S1", "S2", "S3", "S4", "S5", "S6", "S7", "S8", " ", None]

# 02:30 on this day falls in the DST gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
BATCH_TIMES = [
    DST_GAP_TIME,
    datetime(2024, 5, 31, 18),
    datetime(2024, 5, 31, 18, 10),
    datetime(2024, 5, 31, 18, 20, 1),
]
UPLOAD_TIMES = [
    DST_GAP_TIME + timedelta(microseconds=999_999),
    datetime(2024, 12, 31, 17, 59, 59, 999_999),
    datetime(2024, 12, 31, 18),
    datetime(2024, 12, 31, 18),
    datetime(2024, 12, 31, 18, 0, 0, 5),
]
ORDER_TIMES = [
    *(
        "2024-03-10 02:30:00",
        "2024/03/10 03:30:00",
        "2024.03.10 04:30:01",
        "2024-03-09 02:30:00",
    ),
    *(
        "2024-02-29 23:59:59",
        "2024-03-16 00:00:00",
        "2024-03-17 00:00:00",
        "2023-12-31 12:00:00",
    ),
    *("2024-05-30 17:59:59", "2024-06-02 08:00:00", "2024-04-20 10:00:00"),
    *(
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-3-1 10:00:00",
    ),
    *("2024-03-01 10:00:00\n", "0000-00-00 00:00:00", "2024-03-01", "45512.4375", ""),
]


def _generate_export_rows(rng, market):
    choices_by_column = {
        "order_id": [*ORDER_IDS, " 9", "40", "41", "42"],
        "ordered_at": ORDER_TIMES,
        "product_id": ["P1", "P2", " P1", "P1_a", "P9"],
        "option_name": ["a", "b", "B", "a_b", "소🍊", "c\u200b"],
        "address": ADDRESSES,
        "quantity": ["1", "2", "3", "-1", "1,000", "2개"],
    }

    def sample_value(name):
        choices = choices_by_column.get(name) or (
            NUMBERS if name in market.numbers else PHONES if "mobile" in name else TEXTS
        )
        return rng.choice(MISSING if rng.random() < 0.1 else choices)

    # File names sort in reverse upload order and are reused by every marketplace.
    return [
        {
            "src_file": f"file{9 - upload_index}",
            "src_row": row_number,
            "uploaded_at": uploaded_at,
        }
        | {name: sample_value(name) for name in market.headers}
        for upload_index, uploaded_at in enumerate(UPLOAD_TIMES)
        for row_number in range(5, 17)
    ]


def _generate_stored_lines(rng, customer_keys):
    orders, deliveries = [], []
    for row_number in range(400):
        platform = rng.choice(LABELS[:3])
        order_id = rng.choice(ORDER_IDS)
        line = {
            "order_key": f"{order_id}_{platform}",
            "recorded_at": rng.choice([*BATCH_TIMES, BATCH_TIMES[-1]]),
            "src_file": rng.choice(["a", "b", "B"]),
            "src_row": row_number,
        }
        order = {
            "order_id": rng.choice([order_id] * 9 + ["nan"]),
            "platform": rng.choice([platform] * 9 + ["elsewhere"]),
            "option_key": rng.choice([*OPTION_KEYS, "O9"]),
            "customer_key": rng.choice([*customer_keys, "", "stranger"]),
            "ordered_at": rng.choice(ORDER_TIMES),
            "order_qty": rng.choice([1, 1, 2, 10, 0, -1, None]),
            **{
                name: rng.choice(
                    [*map(Decimal, ("0", "0", "100", "100", "-100", "2.5001")), None]
                )
                for name in AMOUNT_COLUMNS
            },
        }
        delivery = {
            "delivery_key": rng.choice([f"배송_{line['order_key']}"] * 9 + ["edited"]),
            "address": rng.choice(ADDRESSES),
            "postal_code": rng.choice(
                ["01234", "1234", " 56789\n", "123", "123456", "１２３４５", "nan"]
            ),
            "ship_date": date(2024, 6, rng.randint(1, 3)),
            "recipient_mobile": rng.choice(PHONES),
            "recorded_at": rng.choice([line["recorded_at"]] * 12 + BATCH_TIMES),
            **{
                name: rng.choice(TEXTS)
                for name in (
                    "recipient_name",
                    "recipient_tel",
                    "message",
                    "freight_terms",
                )
            },
        }
        # Give some shipments a second line, and occasionally leave an order or delivery row unmatched.
        for line_index in range(rng.choice([1, 1, 2])):
            source_position = {"src_row": row_number + 1000 * line_index}
            if rng.random() < 0.93:
                orders.append(
                    line
                    | order
                    | source_position
                    | ({"option_key": rng.choice(OPTION_KEYS)} if line_index else {})
                )
            if rng.random() < 0.93:
                deliveries.append(line | delivery | source_position)
    return orders, deliveries


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    buyers = [(rng.choice(PHONES), rng.choice(LABELS)) for _ in range(30)]
    customer_keys = [f"{mobile}_{platform}" for mobile, platform in buyers]
    customers = [
        {
            "customer_key": key,
            "customer_mobile": rng.choice([mobile] * 3 + [rng.choice(PHONES)]),
            "platform": rng.choice([platform] * 9 + [f"{platform} "]),
            "customer_name": rng.choice(TEXTS),
        }
        for key, (mobile, platform) in rng.choices(
            list(zip(customer_keys, buyers)), k=25
        )
    ]
    options = [
        {
            "option_key": rng.choice([*OPTION_KEYS, " O1", "O9", None]),
            "option_id": rng.choice(
                [f"{product}_{name}"] * 6 + [f" {product}_{name}", None]
            ),
            "product_id": rng.choice([product] * 6 + [None]),
            "option_discount": rng.choice(NUMBERS + MISSING),
        }
        for product, name in rng.choices(
            [(p, n) for p in ("P1", "P2", "") for n in ("a", "b", "", "a_b", "대🍊")],
            k=24,
        )
    ]
    option_skus = [
        {
            "option_key": rng.choice([*OPTION_KEYS, "O8", None]),
            "sku_key": rng.choice([*SKU_KEYS, "S9"]),
            "sku_units": rng.choice([1, 2, 3, 10, 0, -1, None]),
        }
        for _ in range(24)
    ]
    sku_names = [
        "사과",
        "사과",
        "★ 배",
        "[한정]포도",
        "nan",
        "???",
        "two\nlines",
        "🍊",
        "Ａ",
        " ",
        None,
    ]
    orders, deliveries = _generate_stored_lines(rng, customer_keys)
    tables = {
        **{market.table: _generate_export_rows(rng, market) for market in MARKETPLACES},
        "store_orders": orders,
        "store_deliveries": deliveries,
        "store_customers": customers,
        "product_options": options,
        "option_skus": [*option_skus, *option_skus[:2]],
        "skus": [
            {"sku_key": key, "sku_name": rng.choice(sku_names)}
            for key in [*SKU_KEYS, "S1", "S2", None]
        ],
    }
    # Shuffle the rows, since results must not depend on storage order.
    return {
        name: rng.sample(
            [
                {"sheet_row": 3 * row_number, **row}
                for row_number, row in enumerate(rows, 1)
            ],
            len(rows),
        )
        for name, rows in tables.items()
    }
