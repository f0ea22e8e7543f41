-- needs: wallet_rfm
rfm_features AS (
  SELECT wallet_address,
    (r - avg(r) OVER ()) / (stddev_pop(r) OVER () + 1e-9) AS f_recency,
    (f - avg(f) OVER ()) / (stddev_pop(f) OVER () + 1e-9) AS f_frequency,
    coalesce((v - avg(v) OVER ()) / (stddev_pop(v) OVER () + 1e-9), CAST('NaN' AS DOUBLE)) AS f_volume
  FROM (
    SELECT wallet_address, rfm_recency AS r, ln(1 + rfm_frequency) AS f,
      CASE WHEN rfm_volume > -1 THEN ln(1 + rfm_volume) END AS v
    FROM wallet_rfm
  )
)
