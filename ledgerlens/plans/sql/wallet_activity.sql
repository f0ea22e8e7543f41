-- needs: dim_wallets
SELECT wallet_address, total_swaps, CAST(total_volume_usd AS DECIMAL(38,6)) AS total_volume, first_seen, last_seen,
  CASE WHEN total_swaps > 0 THEN CAST(total_volume_usd AS DOUBLE) / total_swaps ELSE 0 END AS avg_swap_size
FROM dim_wallets
