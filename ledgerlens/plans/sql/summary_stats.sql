-- needs: protocol_health, volume_anomalies
SELECT coalesce((SELECT sum(total_volume_usd) FROM protocol_health), 0.0) AS total_volume_usd,
  CAST(coalesce((SELECT sum(total_swaps) FROM protocol_health), 0) AS BIGINT) AS total_swaps,
  CAST(coalesce((SELECT arg_max(unique_active_wallets, date_bucket) FROM protocol_health), 0) AS BIGINT) AS active_wallets,
  (SELECT count(*) FROM volume_anomalies) AS anomaly_count
