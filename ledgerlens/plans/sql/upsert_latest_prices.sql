SELECT token_address, best.coingecko_id, best.price_usd, best.fetched_at, best.source
FROM (
  SELECT token_address,
    arg_max({'coingecko_id': coingecko_id, 'price_usd': price_usd, 'fetched_at': fetched_at, 'source': source},
            (fetched_at, price_usd, coalesce(source, ''), coingecko_id)) AS best
  FROM (
    SELECT lower(regexp_replace(token_address, '^\s+|\s+$', '', 'g')) AS token_address, coingecko_id,
      price_usd, timezone('UTC', fetched_at) AS fetched_at, source
    FROM price_quotes WHERE price_usd IS NOT NULL
  ) GROUP BY token_address
)
