SELECT source_table, latest_loaded, age_seconds,
  CASE WHEN latest_loaded IS NULL THEN 'error'
    WHEN source_table = 'raw_events' AND age_seconds > 6 * 3600 THEN 'error'
    WHEN age_seconds > 3600 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT source_table, latest_loaded,
    CAST(trunc((epoch_us(TIMESTAMP '2025-05-01 00:00:00') - epoch_us(latest_loaded)) / 1e6) AS BIGINT) AS age_seconds
  FROM (
    SELECT 'raw_events' AS source_table, max(timezone('UTC', created_at)) AS latest_loaded FROM raw_events
    UNION ALL SELECT 'raw_swaps', max(timezone('UTC', created_at)) FROM raw_swaps
    UNION ALL SELECT 'raw_transfers', max(timezone('UTC', created_at)) FROM raw_transfers
  )
)
