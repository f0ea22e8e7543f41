-- needs: fact_swaps
wallet_day AS (
  SELECT CAST(event_timestamp AS DATE) AS d, wallet_address, sum(amount_usd) AS v
  FROM fact_swaps GROUP BY 1, 2
)
