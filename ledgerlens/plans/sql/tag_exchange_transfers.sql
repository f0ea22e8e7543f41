-- needs: fact_transfers, labels
SELECT transfer_id, from_exchange, to_exchange,
  CASE WHEN from_exchange AND to_exchange THEN 'internal' WHEN to_exchange THEN 'deposit'
    WHEN from_exchange THEN 'withdrawal' END AS exchange_flow
FROM (
  SELECT f.transfer_id,
    EXISTS (SELECT 1 FROM labels l WHERE l.label = 'exchange'
      AND l.wallet_address = lower(regexp_replace(f.from_address, '^\s+|\s+$', '', 'g'))) AS from_exchange,
    EXISTS (SELECT 1 FROM labels l WHERE l.label = 'exchange'
      AND l.wallet_address = lower(regexp_replace(f.to_address, '^\s+|\s+$', '', 'g'))) AS to_exchange
  FROM fact_transfers f
)
