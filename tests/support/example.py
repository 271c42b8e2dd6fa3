"""A small Coupang upload with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

RUN_AT = datetime(2024, 12, 10, 18)


def make_line(
    order_id, name, mobile, product_id, option_name, quantity, paid_amount, address
):
    return {
        "order_id": order_id,
        "buyer_name": name,
        "buyer_mobile": mobile,
        "recipient_name": name,
        "recipient_mobile": mobile,
        "product_id": product_id,
        "option_name": option_name,
        "quantity": quantity,
        "paid_amount": paid_amount,
        "address": address,
    }


LINES = [
    make_line("100", "Kim", "010-1", "P1", "소", "2", "30,000", "A"),
    make_line("101", "Lee", "010-2", "P1", "대", "1", "50,000", "A"),
    make_line("102", "Park", "010-3", "P1", "소", "1", "15,000", "B"),
    make_line("102", "Park", "010-3", "P2", None, "1", "10,000", "B"),
    make_line("103", "Choi", "010-4", "P9", "소", "1개", "5,000", "C"),
    make_line("  ", "Han", "010-5", "P1", "소", "1", "1,000", "D"),
]

TABLES = {
    "coupang_export": LINES,
    "product_options": [
        {
            "option_key": "O1",
            "option_id": "P1_소",
            "product_id": "P1",
            "option_discount": "1,000",
        },
        {
            "option_key": "O2",
            "option_id": "P1_대",
            "product_id": "P1",
            "option_discount": "2,000",
        },
        {
            "option_key": "O3",
            "option_id": "P2_",
            "product_id": "P2",
            "option_discount": "",
        },
    ],
    "option_skus": [
        {"option_key": "O1", "sku_key": "S1", "sku_units": 1},
        {"option_key": "O2", "sku_key": "S1", "sku_units": 3},
        {"option_key": "O2", "sku_key": "S2", "sku_units": 1},
        {"option_key": "O3", "sku_key": "S2", "sku_units": 2},
    ],
    "skus": [
        {"sku_key": "S1", "sku_name": "사과"},
        {"sku_key": "S2", "sku_name": "배"},
    ],
    "store_customers": [
        {
            "customer_key": "010-1_쿠팡",
            "customer_name": "Kim",
            "customer_mobile": "010-1",
            "platform": "쿠팡",
        },
        {
            "customer_key": "010-2_네이버",
            "customer_name": "Lee",
            "customer_mobile": "010-2",
            "platform": "네이버",
        },
    ],
}

# Address A combines two customers and gets two rows, as its SKUs come from different sets of orders. C has no SKUs.
MANIFEST_COLUMNS = (
    "address",
    "order_id",
    "customer_name",
    "recipient_name",
    "sku_names",
    "sku_qtys",
)
EXPECTED_MANIFEST = [
    ("A", "100\n101", "Kim", "Lee", "사과", "5"),
    ("A", "101", "Lee", "Lee", "배", "1"),
    ("B", "102", "Park", "Park", "사과\n배", "1\n2"),
]
