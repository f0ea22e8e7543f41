-- needs: fact_swaps
SELECT swap_id, event_timestamp FROM fact_swaps WHERE event_timestamp > TIMESTAMP '2025-05-01 00:00:00'
