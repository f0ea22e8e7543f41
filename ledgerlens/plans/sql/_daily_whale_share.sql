-- needs: fact_swaps
daily_whale_share AS (
  SELECT d,
    CASE WHEN total = 0 THEN 0.0
      ELSE floor(100.0 * CAST(whale AS DOUBLE) / CAST(total AS DOUBLE) * 1e4 + 0.5) / 1e4
    END AS whale_share_pct
  FROM (
    SELECT CAST(event_timestamp AS DATE) AS d,
      sum(CASE WHEN amount_usd >= 50000 THEN amount_usd ELSE 0 END) AS whale,
      sum(amount_usd) AS total
    FROM fact_swaps GROUP BY 1
  )
)
