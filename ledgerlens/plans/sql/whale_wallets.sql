-- needs: wallet_rfm
SELECT wallet_address, rn <= k AS top_volume, max_swap_usd >= 50000 AS large_swap, rfm_volume
FROM (
  SELECT *, row_number() OVER (ORDER BY rfm_volume DESC, wallet_address ASC) AS rn,
    greatest(1, count(*) OVER () // 100) AS k
  FROM wallet_rfm
) WHERE rn <= k OR max_swap_usd >= 50000
