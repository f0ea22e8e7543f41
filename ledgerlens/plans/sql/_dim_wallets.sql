-- needs: staged_swaps, staged_transfers
dim_wallets AS (
  SELECT wallet_address, min(ts) AS first_seen, max(ts) AS last_seen,
    CAST(sum(is_swap) AS BIGINT) AS total_swaps,
    CAST(sum(usd) AS DECIMAL(38,6)) AS total_volume_usd,
    'retail' AS segment, CAST(NULL AS DOUBLE) AS rfm_score, CAST(NULL AS VARCHAR) AS label
  FROM (
    SELECT sender_address AS wallet_address, event_timestamp AS ts, 1 AS is_swap, coalesce(usd_value, 0) AS usd
    FROM staged_swaps
    UNION ALL SELECT from_address, event_timestamp, 0, 0 FROM staged_transfers
    UNION ALL SELECT to_address, event_timestamp, 0, 0 FROM staged_transfers
  ) WHERE wallet_address IS NOT NULL
  GROUP BY wallet_address
)
