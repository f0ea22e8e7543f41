-- needs: registry
SELECT r.token_address, q.fetched_at, arg_max(r.coingecko_id, q.price_usd) AS coingecko_id,
  max(q.price_usd) AS price_usd, 'payload' AS source
FROM (
  SELECT timezone('UTC', p.fetched_at) AS fetched_at, e.key AS price_id,
    CAST(round(CAST(e.value ->> 'usd' AS DECIMAL(38,18)), 12) AS DECIMAL(28,12)) AS price_usd,
    json_type(e.value -> 'usd') AS t
  FROM (SELECT fetched_at, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body
        FROM price_payloads WHERE body IS NOT NULL) p,
    json_each(p.body) e
  WHERE json_type(e.value) = 'OBJECT'
) q
JOIN registry r ON r.coingecko_id = q.price_id
WHERE q.t IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') AND q.price_usd > 0
GROUP BY r.token_address, q.fetched_at
