wallet_rfm AS (
  SELECT w AS wallet_address,
    (epoch_us(TIMESTAMP '2025-05-01 00:00:00') - epoch_us(max(ts))) / 86400e6 AS rfm_recency,
    count(*) AS rfm_frequency,
    CAST(sum(amt) AS DOUBLE) AS rfm_volume,
    min(ts) AS first_swap_at,
    CAST(max(amt) AS DOUBLE) AS max_swap_usd
  FROM (
    SELECT lower(regexp_replace(sender_address, '^\s+|\s+$', '', 'g')) AS w,
      timezone('UTC', event_timestamp) AS ts, coalesce(usd_value, 0) AS amt
    FROM raw_swaps
    WHERE timezone('UTC', event_timestamp) >= TIMESTAMP '2025-05-01 00:00:00' - INTERVAL 30 DAY
  ) WHERE w IS NOT NULL AND w <> ''
  GROUP BY w
)
