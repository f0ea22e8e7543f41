-- needs: registry, token_touches
dim_tokens AS (
  SELECT r.token_address, r.symbol, r.name, r.decimals, r.coingecko_id, s.first_seen
  FROM registry r
  LEFT JOIN (SELECT token_address, min(event_timestamp) AS first_seen FROM token_touches GROUP BY 1) s
    ON s.token_address = r.token_address
)
