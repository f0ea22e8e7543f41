-- needs: fact_swaps
SELECT token_in_address AS token_address,
  count(*) FILTER (WHERE b) AS swaps_before,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE b), 0) AS DECIMAL(38,6)) AS volume_before,
  avg(CAST(amount_usd AS DOUBLE)) FILTER (WHERE b) AS mean_before,
  count(*) FILTER (WHERE NOT b) AS swaps_after,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE NOT b), 0) AS DECIMAL(38,6)) AS volume_after,
  avg(CAST(amount_usd AS DOUBLE)) FILTER (WHERE NOT b) AS mean_after
FROM (
  SELECT token_in_address, amount_usd, event_timestamp < TIMESTAMP '2025-04-01 00:00:00' AS b
  FROM fact_swaps
  WHERE event_timestamp >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 7 DAY
    AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00' + INTERVAL 7 DAY
) GROUP BY token_in_address
