-- needs: fact_swaps
SELECT CAST(event_timestamp AS DATE) AS date_bucket,
  token_in_address AS token_address,
  count(*) AS swap_count,
  CAST(sum(amount_usd) AS DECIMAL(38,6)) AS volume_usd,
  count(DISTINCT wallet_address) AS unique_wallets
FROM fact_swaps
GROUP BY 1, 2
