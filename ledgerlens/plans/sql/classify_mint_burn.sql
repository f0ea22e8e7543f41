-- needs: fact_transfers
SELECT transfer_id, token_address, amount_usd,
  CASE WHEN lower(regexp_replace(from_address, '^\s+|\s+$', '', 'g')) = '0x0000000000000000000000000000000000000000' THEN 'mint'
    WHEN lower(regexp_replace(to_address, '^\s+|\s+$', '', 'g')) = '0x0000000000000000000000000000000000000000' THEN 'burn'
    ELSE 'transfer' END AS event_class
FROM fact_transfers
