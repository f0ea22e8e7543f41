-- needs: fact_transfers
token_flows AS (
  SELECT hour_bucket, token_address, inflow_usd, outflow_usd,
    CAST(inflow_usd - outflow_usd AS DECIMAL(38,6)) AS net_flow_usd,
    unique_senders, unique_receivers,
    CASE WHEN inflow_usd - outflow_usd > 1000 THEN 'accumulation'
      WHEN inflow_usd - outflow_usd < -1000 THEN 'distribution'
      ELSE 'neutral' END AS flow_direction
  FROM (
    SELECT date_trunc('hour', event_timestamp) AS hour_bucket, token_address,
      CAST(sum(CASE WHEN lower(direction) = 'in' THEN amount_usd ELSE 0 END) AS DECIMAL(38,6)) AS inflow_usd,
      CAST(sum(CASE WHEN lower(direction) = 'in' THEN 0 ELSE amount_usd END) AS DECIMAL(38,6)) AS outflow_usd,
      count(DISTINCT coalesce(from_address, '')) AS unique_senders,
      count(DISTINCT coalesce(to_address, '')) AS unique_receivers
    FROM fact_transfers
    WHERE event_timestamp >= TIMESTAMP '2025-05-01 00:00:00' - INTERVAL 336 HOUR
      AND token_address IS NOT NULL
      AND regexp_replace(token_address, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1, 2
  )
)
