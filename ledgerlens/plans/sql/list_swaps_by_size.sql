-- needs: fact_swaps
SELECT swap_id, wallet_address, token_in_address, amount_usd, event_timestamp
FROM fact_swaps ORDER BY event_timestamp DESC, swap_id ASC LIMIT 100
