-- needs: fact_swaps, volume_anomalies
SELECT f.swap_id, a.hour_bucket, a.token_address, f.wallet_address, f.amount_usd,
  a.z_score AS anomaly_score, a.severity
FROM fact_swaps f
JOIN volume_anomalies a
  ON a.hour_bucket = date_trunc('hour', f.event_timestamp) AND a.token_address = f.token_in_address
