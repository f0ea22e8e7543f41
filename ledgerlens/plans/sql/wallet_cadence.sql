-- needs: fact_swaps
SELECT wallet_address, count(*) AS total_swaps,
  count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
  count(*) / count(DISTINCT CAST(event_timestamp AS DATE)) AS swaps_per_active_day,
  min(event_timestamp) AS first_swap_at, max(event_timestamp) AS last_swap_at
FROM fact_swaps GROUP BY wallet_address
