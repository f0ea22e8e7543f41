SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS hour_bucket,
  lower(regexp_replace(token0_address, '^\s+|\s+$', '', 'g')) AS token_address,
  count(*) AS swap_count,
  CAST(sum(coalesce(usd_value, 0)) AS DECIMAL(38,6)) AS volume_usd,
  count(DISTINCT lower(regexp_replace(sender_address, '^\s+|\s+$', '', 'g'))) AS unique_wallets
FROM raw_swaps WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
