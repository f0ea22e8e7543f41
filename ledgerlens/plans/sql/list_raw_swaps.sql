SELECT tx_hash, block_number, sender_address, token0_address, token1_address, amount0, amount1,
  usd_value, size_bucket, timezone('UTC', event_timestamp) AS event_timestamp
FROM raw_swaps ORDER BY event_timestamp DESC NULLS LAST, id ASC, tx_hash ASC NULLS LAST LIMIT 100
