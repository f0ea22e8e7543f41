-- needs: staged_swaps, staged_transfers
token_touches AS (
  SELECT token0_address AS token_address, event_timestamp FROM staged_swaps
  UNION ALL SELECT token1_address, event_timestamp FROM staged_swaps
  UNION ALL SELECT token_address, event_timestamp FROM staged_transfers
)
