"""Export configurations for the five marketplaces. All processing code is shared."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Marketplace:
    """A marketplace's workbook layout and its mapping to the shared order line schema.

    Attributes:
        name: Short ASCII name, used for tables and folders.
        label: The platform label, stored with every row and used as the suffix of every key.
        headers: Export column name to workbook header.
        numbers: The export columns that hold a quantity or an amount in KRW.
        texts: Line field to export column. Other text fields come from the column of the same name, or are ''.
        amounts: Line field to an SQL expression over ``numbers``. Other amounts come from the column of the same
            name, or are 0.
        header_row: 1-based index of the header row.
        sheet: Name of the data sheet, or None for the first sheet.
        discount_from_catalogue: Use the ordered option's catalogue discount, because the export has none.
        payout_less_product_discount: Subtract the product's catalogue discount from the payout, once per line.
    """

    name: str
    label: str
    headers: Mapping[str, str]
    numbers: tuple[str, ...]
    texts: Mapping[str, str]
    amounts: Mapping[str, str]
    header_row: int = 1
    sheet: str | None = None
    discount_from_catalogue: bool = False
    payout_less_product_discount: bool = False

    @property
    def table(self) -> str:
        return f"{self.name}_export"


# Labels, sheet names and headers match the marketplace exports exactly.
ELEVEN = Marketplace(
    name="eleven",
    label="11st",
    header_row=2,
    headers={
        "order_id": "주문번호",
        "ordered_at": "주문일시",
        "paid_at": "결제일시",
        "buyer_id": "구매자ID",
        "buyer_name": "구매자",
        "mobile": "휴대폰번호",
        "tel": "전화번호",
        "product_id": "상품번호",
        "option_name": "옵션",
        "quantity": "수량",
        "order_amount": "주문금액",
        "seller_discount": "판매자기본할인금액",
        "extra_discount": "판매자 추가할인금액",
        "service_fee": "서비스이용료",
        "settlement_due": "정산예정금액",
        "shipping_fee": "배송비",
        "recipient_name": "수취인",
        "address": "주소",
        "postal_code": "우편번호",
        "message": "배송메시지",
    },
    numbers=(
        "quantity",
        "order_amount",
        "seller_discount",
        "extra_discount",
        "service_fee",
        "settlement_due",
        "shipping_fee",
    ),
    texts={
        "customer_id": "buyer_id",
        "customer_name": "buyer_name",
        "customer_mobile": "mobile",
        "customer_tel": "tel",
        "recipient_mobile": "mobile",
        "recipient_tel": "tel",
    },
    amounts={
        "sale_amount": "order_amount",
        "discount_amount": "seller_discount + extra_discount",
        "platform_fee": "service_fee",
        "settlement_amount": "settlement_due",
    },
)

NAVER = Marketplace(
    name="naver",
    label="네이버",
    header_row=2,
    sheet="발주발송관리",
    headers={
        "order_id": "주문번호",
        "ordered_at": "주문일시",
        "paid_at": "결제일",
        "order_status": "주문상태",
        "buyer_id": "구매자ID",
        "buyer_name": "구매자명",
        "buyer_mobile": "구매자연락처",
        "product_id": "상품번호",
        "option_name": "옵션정보",
        "quantity": "수량",
        "product_price": "상품가격",
        "option_price": "옵션가격",
        "payment_fee": "네이버페이 주문관리 수수료",
        "sales_fee": "매출연동 수수료",
        "settlement_due": "정산예정금액",
        "shipping_fee": "배송비 합계",
        "gift": "사은품",
        "recipient_name": "수취인명",
        "recipient_mobile": "수취인연락처1",
        "recipient_tel": "수취인연락처2",
        "address": "통합배송지",
        "postal_code": "우편번호",
        "message": "배송메세지",
        "delivery_method": "배송방법",
    },
    numbers=(
        "quantity",
        "product_price",
        "option_price",
        "payment_fee",
        "sales_fee",
        "settlement_due",
        "shipping_fee",
    ),
    texts={
        "customer_id": "buyer_id",
        "customer_name": "buyer_name",
        "customer_mobile": "buyer_mobile",
        "pickup_method": "delivery_method",
    },
    amounts={
        "sale_amount": "try_add(product_price, try_multiply(option_price, quantity))",
        "platform_fee": "payment_fee + sales_fee",
        "settlement_amount": "settlement_due",
    },
    discount_from_catalogue=True,
)

# Coupang's export has no fee column; this is the agreed rate on the amount paid.
COUPANG_FEE_RATE = "0.1166"

COUPANG = Marketplace(
    name="coupang",
    label="쿠팡",
    headers={
        "order_id": "주문번호",
        "ordered_at": "주문일",
        "buyer_name": "구매자",
        "buyer_mobile": "구매자전화번호",
        "product_id": "옵션ID",
        "option_name": "등록옵션명",
        "quantity": "구매수(수량)",
        "paid_amount": "결제액",
        "shipping_fee": "배송비",
        "recipient_name": "수취인이름",
        "recipient_mobile": "수취인전화번호",
        "address": "수취인 주소",
        "postal_code": "우편번호",
        "message": "배송메세지",
    },
    numbers=("quantity", "paid_amount", "shipping_fee"),
    texts={
        "paid_at": "ordered_at",
        "customer_name": "buyer_name",
        "customer_mobile": "buyer_mobile",
    },
    amounts={
        "sale_amount": "paid_amount",
        "platform_fee": f"paid_amount * {COUPANG_FEE_RATE}",
        "settlement_amount": f"paid_amount * (1 - {COUPANG_FEE_RATE})",
    },
    discount_from_catalogue=True,
    payout_less_product_discount=True,
)

# The Always export has no buyer columns, so the recipient is used as the customer.
ALWAYS = Marketplace(
    name="always",
    label="올웨이즈",
    headers={
        "order_id": "주문아이디",
        "ordered_at": "주문 시점",
        "product_id": "상품아이디",
        "option_name": "옵션",
        "quantity": "수량",
        "product_price": "상품가격",
        "platform_coupon": "올웨이즈 부담 쿠폰할인금",
        "seller_coupon": "판매자 부담 쿠폰할인금",
        "settlement_due": "정산대상금액(수수료 제외)",
        "shipping_fee": "배송비",
        "recipient_name": "수령인",
        "recipient_mobile": "수령인 연락처",
        "address": "주소",
        "postal_code": "우편번호",
        "door_code": "공동현관 비밀번호",
        "receive_method": "수령 방법",
    },
    numbers=(
        "quantity",
        "product_price",
        "platform_coupon",
        "seller_coupon",
        "settlement_due",
        "shipping_fee",
    ),
    texts={
        "paid_at": "ordered_at",
        "customer_name": "recipient_name",
        "customer_mobile": "recipient_mobile",
        "message": "door_code",
        "pickup_method": "receive_method",
    },
    amounts={
        "sale_amount": "product_price",
        "discount_amount": "platform_coupon + seller_coupon",
        "settlement_amount": "settlement_due",
    },
)

# Gmarket shares Auction's export and label.
AUCTION = Marketplace(
    name="auction",
    label="옥션",
    headers={
        "order_id": "주문번호",
        "ordered_at": "주문일자(결제확인전)",
        "paid_at": "결제일",
        "buyer_id": "구매자아이디",
        "buyer_name": "구매자명",
        "buyer_mobile": "구매자 휴대폰",
        "buyer_tel": "구매자 전화번호",
        "product_id": "상품번호",
        "option_name": "옵션",
        "quantity": "수량",
        "sale_amount": "판매금액",
        "seller_coupon": "판매자쿠폰할인",
        "buyer_coupon": "구매쿠폰적용금액",
        "member_discount": "우수회원할인",
        "service_fee": "서비스이용료",
        "settlement_due": "정산예정금액",
        "shipping_fee": "배송비 금액",
        "gift": "사은품",
        "recipient_name": "수령인명",
        "recipient_mobile": "수령인 휴대폰",
        "recipient_tel": "수령인 전화번호",
        "address": "주소",
        "postal_code": "우편번호",
        "message": "배송시 요구사항",
    },
    numbers=(
        "quantity",
        "sale_amount",
        "seller_coupon",
        "buyer_coupon",
        "member_discount",
        "service_fee",
        "settlement_due",
        "shipping_fee",
    ),
    texts={
        "customer_id": "buyer_id",
        "customer_name": "buyer_name",
        "customer_mobile": "buyer_mobile",
        "customer_tel": "buyer_tel",
    },
    amounts={
        "discount_amount": "seller_coupon + buyer_coupon + member_discount",
        "platform_fee": "service_fee",
        "settlement_amount": "settlement_due",
    },
)

MARKETPLACES = (ELEVEN, NAVER, COUPANG, ALWAYS, AUCTION)
