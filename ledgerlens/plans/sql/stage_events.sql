SELECT id, block_number, tx_hash, log_index, contract_address, event_name, event_params,
  event_timestamp, created_at
FROM (
  SELECT id, block_number, tx_hash, log_index, lower(contract_address) AS contract_address, event_name,
    event_params, timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', created_at) AS created_at,
    row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY id) AS r
  FROM raw_events
  WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL AND block_number IS NOT NULL
    AND event_timestamp IS NOT NULL
    AND timezone('UTC', event_timestamp) <= TIMESTAMP '2025-05-01 00:00:00'
) WHERE r = 1
