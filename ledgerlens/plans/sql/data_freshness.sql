SELECT latest_event,
  CAST(trunc((epoch_us(TIMESTAMP '2025-05-01 00:00:00') - epoch_us(latest_event)) / 1e6) AS BIGINT) AS seconds_since
FROM (SELECT max(timezone('UTC', event_timestamp)) AS latest_event FROM raw_events)
