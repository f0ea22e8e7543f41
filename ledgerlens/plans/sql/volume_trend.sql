-- needs: fact_swaps
SELECT hour_bucket, CAST(sum(volume_usd) AS DECIMAL(38,6)) AS volume_usd, CAST(sum(swap_count) AS BIGINT) AS swap_count
FROM (
  SELECT date_trunc('hour', event_timestamp) AS hour_bucket, token_in_address AS token_address,
    count(*) AS swap_count, sum(amount_usd) AS volume_usd
  FROM fact_swaps GROUP BY 1, 2 ORDER BY 1 DESC, 2 ASC LIMIT 24
) GROUP BY hour_bucket ORDER BY hour_bucket
