"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_key(tx_hash="tx_hash", log_index="log_index") -> Column:
    """Lower-case hex MD5 of `tx_hash-log_index`, the fact tables' key."""
    return F.md5(F.concat_ws("-", F.col(tx_hash), F.col(log_index).cast("string")))


def anomaly_key(token="token_address", hour="hour_bucket") -> Column:
    """Deterministic anomaly id: MD5 of `token-epoch_seconds_of_hour`."""
    return F.md5(F.concat_ws("-", F.col(token), F.unix_seconds(F.col(hour)).cast("string")))
