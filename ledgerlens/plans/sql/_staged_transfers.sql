-- Landed transfers with complete keys worth at least 1000 USD, lowest id per key.
staged_transfers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, block_number, tx_hash, log_index,
      lower(regexp_replace(token_address, '^\s+|\s+$', '', 'g')) AS token_address,
      lower(regexp_replace(from_address, '^\s+|\s+$', '', 'g')) AS from_address,
      lower(regexp_replace(to_address, '^\s+|\s+$', '', 'g')) AS to_address,
      amount_raw, amount, usd_value, direction,
      coalesce(is_exchange, false) AS is_exchange,
      timezone('UTC', event_timestamp) AS event_timestamp,
      timezone('UTC', created_at) AS created_at,
      row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY id) AS rn
    FROM raw_transfers
    WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL
      AND block_number IS NOT NULL AND event_timestamp IS NOT NULL
      AND usd_value >= 1000
  ) WHERE rn = 1
)
