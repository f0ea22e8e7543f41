-- needs: fact_swaps, daily_gini, daily_whale_share
protocol_health AS (
  SELECT p.d AS date_bucket,
    p.unique_active_wallets, p.total_swaps,
    CAST(p.volume AS DOUBLE) AS total_volume_usd,
    p.median_swap_size,
    floor(g.gini * 1e6 + 0.5) / 1e6 AS gini_coefficient,
    w.whale_share_pct,
    floor(least(100.0,
        CASE WHEN p.volume > 0 THEN least(30.0, 30.0 * CAST(p.volume AS DOUBLE) / 1e6) ELSE 0.0 END
        + least(25.0, p.unique_active_wallets / 10.0)
        + 25.0 * (1.0 - g.gini)
        + least(20.0, p.total_swaps / 50.0)) * 1e2 + 0.5) / 1e2 AS health_score
  FROM (
    SELECT CAST(event_timestamp AS DATE) AS d,
      count(DISTINCT wallet_address) AS unique_active_wallets,
      count(*) AS total_swaps,
      sum(amount_usd) AS volume,
      median(CAST(amount_usd AS DOUBLE)) AS median_swap_size
    FROM fact_swaps GROUP BY 1
  ) p
  JOIN daily_gini g ON g.d = p.d
  JOIN daily_whale_share w ON w.d = p.d
)
