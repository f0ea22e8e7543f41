-- needs: staged_transfers
fact_transfers AS (
  SELECT md5(tx_hash || '-' || CAST(log_index AS VARCHAR)) AS transfer_id,
    block_number, tx_hash, from_address, to_address, token_address, amount,
    usd_value AS amount_usd,
    coalesce(direction, 'unknown') AS direction,
    event_timestamp
  FROM staged_transfers
)
