-- needs: fact_swaps
SELECT swap_id, amount_usd FROM fact_swaps WHERE amount_usd < 0
