-- needs: fact_swaps
SELECT date_trunc('hour', event_timestamp) AS hour_bucket,
  token_in_address AS token_address,
  count(*) AS swap_count,
  CAST(sum(amount_usd) AS DECIMAL(38,6)) AS volume_usd,
  count(DISTINCT wallet_address) AS unique_wallets,
  CAST(sum(amount_usd) AS DOUBLE) / count(*) AS avg_size,
  max(amount_usd) AS max_size
FROM fact_swaps
GROUP BY 1, 2
