-- needs: staged_swaps
SELECT s.swap_id, s.sold_token, s.sold_amount, q.fetched_at AS quote_fetched_at,
  CAST(round(s.sold_amount * q.price, 6) AS DECIMAL(28,6)) AS usd_as_of,
  CASE WHEN q.fetched_at IS NOT NULL THEN
    CAST(trunc((epoch_us(s.event_timestamp) - epoch_us(q.fetched_at)) / 1e6) AS BIGINT) END AS quote_age_seconds,
  CASE WHEN q.fetched_at IS NOT NULL THEN
    trunc((epoch_us(s.event_timestamp) - epoch_us(q.fetched_at)) / 1e6) < 300 END AS is_fresh
FROM (
  SELECT md5(tx_hash || '-' || CAST(log_index AS VARCHAR)) AS swap_id,
    CASE WHEN amount0 < 0 THEN token1_address ELSE token0_address END AS sold_token,
    abs(CASE WHEN amount0 < 0 THEN amount1 ELSE amount0 END) AS sold_amount,
    event_timestamp
  FROM staged_swaps
) s
ASOF LEFT JOIN (
  SELECT lower(regexp_replace(token_address, '^\s+|\s+$', '', 'g')) AS token, timezone('UTC', fetched_at) AS fetched_at,
    max(price_usd) AS price
  FROM price_quotes WHERE price_usd > 0 GROUP BY 1, 2
) q ON q.token = s.sold_token AND q.fetched_at <= s.event_timestamp
