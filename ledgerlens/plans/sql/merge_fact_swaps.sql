-- needs: fact_swaps
SELECT swap_id, tx_hash, wallet_address, token_in_address, amount_usd, event_timestamp, is_whale, wallet_segment
FROM fact_swaps
