-- needs: token_flows
SELECT a.token_address AS token_a, b.token_address AS token_b,
  count(*) AS common_hours,
  CASE WHEN min(a.net_flow_usd) = max(a.net_flow_usd) OR min(b.net_flow_usd) = max(b.net_flow_usd) THEN NULL
    ELSE corr(CAST(a.net_flow_usd AS DOUBLE), CAST(b.net_flow_usd AS DOUBLE)) END AS correlation
FROM token_flows a
JOIN token_flows b ON a.hour_bucket = b.hour_bucket AND a.token_address < b.token_address
GROUP BY 1, 2
HAVING count(*) >= 2
