-- needs: fact_transfers
SELECT transfer_id, tx_hash, token_address, amount_usd, direction, event_timestamp FROM fact_transfers
