registry AS (
  SELECT token_address, symbol, name, decimals, coingecko_id FROM (
    SELECT lower(regexp_replace(token_address, '^\s+|\s+$', '', 'g')) AS token_address,
      symbol, name, CAST(decimals AS INTEGER) AS decimals, coingecko_id,
      row_number() OVER (PARTITION BY lower(regexp_replace(token_address, '^\s+|\s+$', '', 'g'))
        ORDER BY symbol ASC NULLS LAST, name ASC NULLS LAST) AS r
    FROM known_tokens
  ) WHERE r = 1
)
