-- needs: protocol_health
SELECT date_bucket,
  count(*) OVER w AS days_in_window,
  avg(health_score) OVER w AS avg_health_score,
  avg(total_volume_usd) OVER w AS avg_volume_usd,
  avg(CAST(unique_active_wallets AS DOUBLE)) OVER w AS avg_active_wallets,
  avg(CAST(total_swaps AS DOUBLE)) OVER w AS avg_swaps
FROM protocol_health
WINDOW w AS (ORDER BY date_bucket RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
