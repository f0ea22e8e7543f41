-- needs: fact_swaps, fact_transfers, dim_tokens, dim_wallets
SELECT * FROM (
  SELECT 'fact_swaps' AS table_name, 'swap_id' AS column_name, count(*) FILTER (WHERE swap_id IS NULL) AS null_rows FROM fact_swaps
  UNION ALL SELECT 'fact_swaps', 'wallet_address', count(*) FILTER (WHERE wallet_address IS NULL) FROM fact_swaps
  UNION ALL SELECT 'fact_swaps', 'amount_usd', count(*) FILTER (WHERE amount_usd IS NULL) FROM fact_swaps
  UNION ALL SELECT 'fact_swaps', 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM fact_swaps
  UNION ALL SELECT 'fact_transfers', 'transfer_id', count(*) FILTER (WHERE transfer_id IS NULL) FROM fact_transfers
  UNION ALL SELECT 'fact_transfers', 'amount_usd', count(*) FILTER (WHERE amount_usd IS NULL) FROM fact_transfers
  UNION ALL SELECT 'dim_tokens', 'token_address', count(*) FILTER (WHERE token_address IS NULL) FROM dim_tokens
  UNION ALL SELECT 'dim_wallets', 'wallet_address', count(*) FILTER (WHERE wallet_address IS NULL) FROM dim_wallets
) WHERE null_rows > 0
