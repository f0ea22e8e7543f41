-- needs: fact_swaps
volume_zscores AS (
  SELECT hour_bucket, token_address,
    CAST(volume AS DOUBLE) AS actual_volume,
    CAST(s AS DOUBLE) / 168 AS expected_volume,
    (CAST(volume * 168 - s AS DOUBLE) / 168) / (CASE WHEN sd = 0 THEN 1e-9 ELSE sd END) AS z_score
  FROM (
    SELECT *, count(*) OVER w AS n, sum(volume) OVER w AS s,
      stddev_pop(CAST(volume AS DOUBLE)) OVER w AS sd
    FROM (
      SELECT date_trunc('hour', event_timestamp) AS hour_bucket, token_in_address AS token_address,
        sum(amount_usd) AS volume
      FROM fact_swaps
      WHERE event_timestamp >= TIMESTAMP '2025-05-01 00:00:00' - INTERVAL 336 HOUR
        AND token_in_address IS NOT NULL
        AND regexp_replace(token_in_address, '^\s+|\s+$', '', 'g') <> ''
      GROUP BY 1, 2
    )
    WINDOW w AS (PARTITION BY token_address ORDER BY hour_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
  ) WHERE n >= 168
)
