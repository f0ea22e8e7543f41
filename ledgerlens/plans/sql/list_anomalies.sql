-- needs: volume_anomalies
SELECT * FROM volume_anomalies ORDER BY detected_at DESC, hour_bucket DESC, anomaly_id ASC LIMIT 50
