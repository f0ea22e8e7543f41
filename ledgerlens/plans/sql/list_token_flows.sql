-- needs: token_flows
SELECT * FROM token_flows ORDER BY hour_bucket DESC, token_address ASC LIMIT 168
