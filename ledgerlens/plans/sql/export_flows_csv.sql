-- needs: token_flows
SELECT hour_bucket, token_address, inflow_usd, outflow_usd, net_flow_usd, flow_direction FROM token_flows
