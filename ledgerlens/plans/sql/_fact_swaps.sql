-- needs: staged_swaps
fact_swaps AS (
  SELECT md5(tx_hash || '-' || CAST(log_index AS VARCHAR)) AS swap_id,
    block_number, tx_hash,
    sender_address AS wallet_address,
    token0_address AS token_in_address,
    token1_address AS token_out_address,
    amount0 AS amount_in, amount1 AS amount_out,
    CAST(coalesce(usd_value, 0) AS DECIMAL(28,6)) AS amount_usd,
    pool_address,
    CAST(NULL AS BIGINT) AS gas_used,
    CAST(NULL AS DECIMAL(28,6)) AS gas_price_gwei,
    event_timestamp,
    coalesce(usd_value, 0) >= 50000 AS is_whale,
    CAST(NULL AS DOUBLE) AS anomaly_score,
    'retail' AS wallet_segment
  FROM staged_swaps
)
