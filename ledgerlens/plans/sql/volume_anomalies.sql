-- needs: volume_anomalies
SELECT * FROM volume_anomalies
