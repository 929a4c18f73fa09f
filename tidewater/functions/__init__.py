"""Column builders: trip fields, money rounding, shop segments and message codecs."""

from tidewater.functions.messages import decode_messages, encode_json
from tidewater.functions.money import (
    exact_avg,
    exact_sum,
    round_decimal_form,
    round_half_away,
    share_pct,
)
from tidewater.functions.shop import clean_text, payment_status, value_segment
from tidewater.functions.trips import (
    as_timestamp,
    duration_minutes,
    epoch_micros_ntz,
    epoch_minutes_ntz,
    is_rush_hour,
    pickup_hour,
    trip_category,
    trip_date,
)

__all__ = [
    "as_timestamp",
    "clean_text",
    "decode_messages",
    "duration_minutes",
    "encode_json",
    "epoch_micros_ntz",
    "epoch_minutes_ntz",
    "exact_avg",
    "exact_sum",
    "is_rush_hour",
    "payment_status",
    "pickup_hour",
    "round_decimal_form",
    "round_half_away",
    "share_pct",
    "trip_category",
    "trip_date",
    "value_segment",
]
