-- needs: fact_swaps
-- The hourly rollup's windows that end at or before the watermark: the newest event time of the
-- complete raw swaps (required keys present), less the default lateness of 30 days.
WITH mark AS (
  SELECT max(event_timestamp) - INTERVAL 30 DAY AS watermark
  FROM raw_swaps
  WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL AND block_number IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT date_trunc('hour', event_timestamp) AS hour_bucket,
  token_in_address AS token_address,
  count(*) AS swap_count,
  CAST(sum(amount_usd) AS DECIMAL(38,6)) AS volume_usd,
  count(DISTINCT wallet_address) AS unique_wallets,
  CAST(sum(amount_usd) AS DOUBLE) / count(*) AS avg_size,
  max(amount_usd) AS max_size
FROM fact_swaps
GROUP BY 1, 2
HAVING date_trunc('hour', max(event_timestamp)) + INTERVAL 1 HOUR <= (SELECT watermark FROM mark)
