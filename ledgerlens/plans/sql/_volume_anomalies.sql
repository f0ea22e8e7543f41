-- needs: volume_zscores
volume_anomalies AS (
  SELECT md5(token_address || '-' || CAST(CAST(epoch(hour_bucket) AS BIGINT) AS VARCHAR)) AS anomaly_id,
    hour_bucket, token_address, actual_volume, expected_volume,
    floor(z_score * 1e4 + 0.5) / 1e4 AS z_score,
    CASE WHEN abs(z_score) > 3 THEN 'critical' WHEN abs(z_score) > 2.5 THEN 'high'
      WHEN abs(z_score) > 2 THEN 'medium' ELSE 'low' END AS severity,
    TIMESTAMP '2025-05-01 00:00:00' AS detected_at
  FROM volume_zscores WHERE abs(z_score) > 1.5
)
