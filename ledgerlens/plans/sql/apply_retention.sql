-- needs: fact_swaps
SELECT swap_id, event_timestamp, amount_usd FROM fact_swaps
WHERE event_timestamp >= TIMESTAMP '2025-05-01 00:00:00' - INTERVAL 30 DAY
