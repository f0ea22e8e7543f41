-- needs: volume_anomalies
SELECT token_address, min(hour_bucket) AS start_hour, max(hour_bucket) AS end_hour,
  count(*) AS hours, max(abs(z_score)) AS max_abs_z,
  arg_max(severity, CASE severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END)
    AS worst_severity
FROM (
  SELECT *, CAST(epoch(hour_bucket) AS BIGINT) // 3600
    - row_number() OVER (PARTITION BY token_address ORDER BY hour_bucket) AS grp
  FROM volume_anomalies
) GROUP BY token_address, grp
HAVING count(*) >= 2
