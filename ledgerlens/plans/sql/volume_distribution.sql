-- needs: fact_swaps
SELECT token_address, count(*) AS hours, avg(x) AS mean_volume,
  CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
  CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS excess_kurtosis
FROM (
  SELECT token_address, x, avg(x) OVER (PARTITION BY token_address) AS mu FROM (
    SELECT date_trunc('hour', event_timestamp) AS h, token_in_address AS token_address,
      CAST(sum(amount_usd) AS DOUBLE) AS x
    FROM fact_swaps GROUP BY 1, 2
  )
) GROUP BY token_address
