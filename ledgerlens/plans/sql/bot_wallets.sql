-- needs: wallet_rfm
SELECT wallet_address, swaps_per_day, avg_size FROM (
  SELECT wallet_address,
    rfm_frequency / greatest(0.1, (epoch_us(TIMESTAMP '2025-05-01 00:00:00') - epoch_us(first_swap_at)) / 86400e6)
      AS swaps_per_day,
    rfm_volume / rfm_frequency AS avg_size
  FROM wallet_rfm
) WHERE swaps_per_day >= 50 AND avg_size < 100
