-- Landed swaps with complete keys, addresses trimmed and lower-cased, lowest id per key.
staged_swaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, block_number, tx_hash, log_index,
      lower(regexp_replace(pool_address, '^\s+|\s+$', '', 'g')) AS pool_address,
      lower(regexp_replace(sender_address, '^\s+|\s+$', '', 'g')) AS sender_address,
      lower(regexp_replace(recipient_address, '^\s+|\s+$', '', 'g')) AS recipient_address,
      lower(regexp_replace(token0_address, '^\s+|\s+$', '', 'g')) AS token0_address,
      lower(regexp_replace(token1_address, '^\s+|\s+$', '', 'g')) AS token1_address,
      amount0, amount1, sqrt_price_x96, liquidity, tick, usd_value,
      timezone('UTC', event_timestamp) AS event_timestamp, size_bucket,
      timezone('UTC', created_at) AS created_at,
      row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY id) AS rn
    FROM raw_swaps
    WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL
      AND block_number IS NOT NULL AND event_timestamp IS NOT NULL
  ) WHERE rn = 1
)
