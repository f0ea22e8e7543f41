-- needs: fact_swaps, fact_transfers, dim_tokens, dim_wallets
SELECT 'fact_swaps' AS table_name, swap_id AS key_value, count(*) AS occurrences FROM fact_swaps
  WHERE swap_id IS NOT NULL GROUP BY swap_id HAVING count(*) > 1
UNION ALL SELECT 'fact_transfers', transfer_id, count(*) FROM fact_transfers
  WHERE transfer_id IS NOT NULL GROUP BY transfer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_tokens', token_address, count(*) FROM dim_tokens
  WHERE token_address IS NOT NULL GROUP BY token_address HAVING count(*) > 1
UNION ALL SELECT 'dim_wallets', wallet_address, count(*) FROM dim_wallets
  WHERE wallet_address IS NOT NULL GROUP BY wallet_address HAVING count(*) > 1
