-- needs: registry, token_touches
SELECT coalesce(r.token_address, s.token_address) AS token_address, r.symbol, r.name, r.decimals,
  r.coingecko_id, s.first_seen, r.token_address IS NOT NULL AS is_registered
FROM registry r
FULL OUTER JOIN (
  SELECT token_address, min(event_timestamp) AS first_seen FROM token_touches
  WHERE token_address IS NOT NULL AND regexp_replace(token_address, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY 1
) s ON s.token_address = r.token_address
