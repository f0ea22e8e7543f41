-- needs: volume_anomalies
SELECT hour_bucket, token_address, actual_volume, expected_volume, z_score, severity FROM volume_anomalies
