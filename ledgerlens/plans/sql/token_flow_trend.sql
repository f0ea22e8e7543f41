-- needs: token_flows
SELECT hour_bucket, token_address,
  count(*) OVER w AS hours_in_window,
  avg(CAST(inflow_usd AS DOUBLE)) OVER w AS avg_inflow_usd,
  avg(CAST(outflow_usd AS DOUBLE)) OVER w AS avg_outflow_usd,
  avg(CAST(net_flow_usd AS DOUBLE)) OVER w AS avg_net_flow_usd
FROM token_flows
WINDOW w AS (PARTITION BY token_address ORDER BY hour_bucket
  RANGE BETWEEN INTERVAL 167 HOUR PRECEDING AND CURRENT ROW)
