-- needs: wallet_day
daily_gini AS (
  SELECT d, any_value(n) AS wallets,
    CASE WHEN any_value(t) = 0 THEN 0.0
      ELSE sum((2 * i - n - 1) * CAST(v AS DOUBLE)) / (any_value(n) * CAST(any_value(t) AS DOUBLE))
    END AS gini
  FROM (
    SELECT d, v,
      row_number() OVER (PARTITION BY d ORDER BY v) AS i,
      count(*) OVER (PARTITION BY d) AS n,
      sum(v) OVER (PARTITION BY d) AS t
    FROM wallet_day
  ) GROUP BY d
)
