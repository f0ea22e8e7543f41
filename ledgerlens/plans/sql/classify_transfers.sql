-- needs: staged_transfers
SELECT md5(tx_hash || '-' || CAST(log_index AS VARCHAR)) AS transfer_id, usd_value AS amount_usd,
  is_exchange,
  CASE WHEN usd_value >= 50000 THEN 'whale' WHEN is_exchange THEN 'exchange' ELSE 'standard' END
    AS transfer_type
FROM staged_transfers
