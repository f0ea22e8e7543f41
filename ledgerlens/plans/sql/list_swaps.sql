-- needs: fact_swaps
SELECT swap_id, tx_hash, wallet_address, token_in_address, token_out_address, amount_in, amount_out,
  amount_usd, event_timestamp, is_whale, wallet_segment
FROM fact_swaps ORDER BY event_timestamp DESC, swap_id ASC LIMIT 100
