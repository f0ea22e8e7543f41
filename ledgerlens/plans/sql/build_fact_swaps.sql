-- needs: fact_swaps
SELECT * FROM fact_swaps
