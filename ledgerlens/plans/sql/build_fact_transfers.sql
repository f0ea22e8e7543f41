-- needs: fact_transfers
SELECT * FROM fact_transfers
