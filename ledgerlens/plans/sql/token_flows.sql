-- needs: token_flows
SELECT * FROM token_flows
