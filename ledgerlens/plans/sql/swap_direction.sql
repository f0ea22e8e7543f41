-- needs: staged_swaps
SELECT md5(tx_hash || '-' || CAST(log_index AS VARCHAR)) AS swap_id,
  CASE WHEN amount0 < 0 THEN token1_address ELSE token0_address END AS sold_token,
  abs(CASE WHEN amount0 < 0 THEN amount1 ELSE amount0 END) AS sold_amount,
  CASE WHEN amount0 < 0 THEN token0_address ELSE token1_address END AS bought_token,
  abs(CASE WHEN amount0 < 0 THEN amount0 ELSE amount1 END) AS bought_amount
FROM staged_swaps
