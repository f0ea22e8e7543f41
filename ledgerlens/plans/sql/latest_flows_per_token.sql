-- needs: token_flows
SELECT hour_bucket, token_address, net_flow_usd, flow_direction FROM (
  SELECT *, row_number() OVER (PARTITION BY token_address ORDER BY hour_bucket DESC) AS r
  FROM (SELECT * FROM token_flows ORDER BY hour_bucket DESC, token_address ASC LIMIT 168)
) WHERE r <= 5
