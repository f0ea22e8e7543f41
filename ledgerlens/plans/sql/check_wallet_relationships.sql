-- needs: fact_swaps, dim_wallets
SELECT f.wallet_address, count(*) AS swaps FROM fact_swaps f
WHERE f.wallet_address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_wallets d WHERE d.wallet_address = f.wallet_address)
GROUP BY f.wallet_address
