"""Date and timestamp expressions.

Timestamps are timezone-naive local times. ``date_trunc`` and similar functions convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap, so these helpers use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time zone that naive timestamps are expressed in.
WAREHOUSE_TIME_ZONE = "Asia/Seoul"

# Orders recorded at or after this hour ship the next day.
SHIPPING_CUTOFF_HOUR = 18

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a timestamp_ntz literal. A plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def whole_second(moment: Column) -> Column:
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + (moment - midnight).cast("bigint").cast("interval second")


def whole_hour(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def as_utc_timestamp(moment: Column) -> Column:
    """Interpret a naive timestamp as UTC, because watermarks do not support timestamp_ntz."""
    return F.timestamp_seconds(
        (moment - timestamp_ntz_literal(_EPOCH)).cast("decimal(20,6)")
    )


def to_warehouse_time(instant: Column) -> Column:
    """Convert an instant to a naive timestamp in the warehouse time zone."""
    utc_time = timestamp_ntz_literal(_EPOCH) + F.make_dt_interval(
        secs=instant.cast("decimal(18,6)")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(WAREHOUSE_TIME_ZONE), utc_time)


def ship_date(recorded_at: Column) -> Column:
    """Return an order line's ship date based on the cutoff hour, regardless of the day of the week."""
    return (
        recorded_at + F.make_dt_interval(hours=F.lit(24 - SHIPPING_CUTOFF_HOUR))
    ).cast("date")


def order_time(
    ordered_at: Column | str = "ordered_at", recorded_at: Column | str = "recorded_at"
) -> Column:
    """Parse the marketplace's order timestamp, falling back to ``recorded_at`` if it is missing or invalid."""
    text = F.replace(
        F.replace(ordered_at, F.lit("/"), F.lit("-")), F.lit("."), F.lit("-")
    )
    parsed = F.when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )
    return F.coalesce(parsed, recorded_at)


def order_date() -> Column:
    return order_time().cast("date")


def format_month(date_col: Column) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.substring(date_col.cast("string"), 1, 7)
