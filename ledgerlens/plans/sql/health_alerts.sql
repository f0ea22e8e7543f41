-- needs: protocol_health
SELECT c.date_bucket, p.health_score AS previous_score, c.health_score,
  p.health_score - c.health_score AS score_drop
FROM protocol_health c
JOIN protocol_health p ON p.date_bucket = c.date_bucket - INTERVAL 1 DAY
WHERE p.health_score - c.health_score > 15
