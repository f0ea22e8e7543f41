"""Column expressions shared by the operators. Every function returns a Column."""

from ledgerlens.functions.text import ZERO_ADDRESS, normalize_address, is_blank
from ledgerlens.functions.keys import event_key, anomaly_key
from ledgerlens.functions.timeutil import (
    as_timestamp,
    ts_lit,
    date_bucket,
    fractional_days,
    hour_bucket,
    whole_seconds_between,
)
from ledgerlens.functions.money import round_half_up, scale_raw_amount, to_usd

__all__ = [
    "ZERO_ADDRESS",
    "normalize_address",
    "is_blank",
    "event_key",
    "anomaly_key",
    "as_timestamp",
    "ts_lit",
    "date_bucket",
    "fractional_days",
    "hour_bucket",
    "whole_seconds_between",
    "round_half_up",
    "scale_raw_amount",
    "to_usd",
]
