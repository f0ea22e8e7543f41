-- needs: fact_transfers, labels
SELECT transfer_id, from_address, to_address,
  CASE WHEN t_to AND NOT t_from THEN 'in' WHEN t_from AND NOT t_to THEN 'out' END AS direction
FROM (
  SELECT f.transfer_id, f.from_address, f.to_address,
    EXISTS (SELECT 1 FROM labels l WHERE l.label = 'tracked'
      AND l.wallet_address = lower(regexp_replace(f.from_address, '^\s+|\s+$', '', 'g'))) AS t_from,
    EXISTS (SELECT 1 FROM labels l WHERE l.label = 'tracked'
      AND l.wallet_address = lower(regexp_replace(f.to_address, '^\s+|\s+$', '', 'g'))) AS t_to
  FROM fact_transfers f
)
