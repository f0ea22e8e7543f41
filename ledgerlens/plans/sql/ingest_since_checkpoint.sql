-- One pass with the default head 22339200, lookback 200 and chunk 9: each contract's range after
-- its checkpoint and the distinct (tx_hash, log_index) logs of that contract inside it.
WITH contract_list AS (
  SELECT DISTINCT lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS contract_address FROM contracts
),
checkpoints AS (
  SELECT lower(regexp_replace(contract_address, '^\s+|\s+$', '', 'g')) AS contract_address,
    max(last_block) AS last_block
  FROM block_checkpoints GROUP BY 1
),
ranges AS (
  SELECT c.contract_address,
    coalesce(k.last_block, greatest(0, 22339200 - 200)) AS from_block,
    least(coalesce(k.last_block, greatest(0, 22339200 - 200)) + 9, 22339200) AS to_block
  FROM contract_list c LEFT JOIN checkpoints k USING (contract_address)
  WHERE coalesce(k.last_block, greatest(0, 22339200 - 200)) < 22339200
),
logs AS (
  SELECT DISTINCT lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS contract_address,
    tx_hash, coalesce(log_index, 0) AS li, block_number
  FROM chain_logs
)
SELECT r.contract_address, CAST(r.from_block AS BIGINT) AS from_block, CAST(r.to_block AS BIGINT) AS to_block,
  count(l.tx_hash) AS log_count, CAST(r.to_block AS BIGINT) AS new_last_block
FROM ranges r
LEFT JOIN logs l ON l.contract_address = r.contract_address
  AND l.block_number > r.from_block AND l.block_number <= r.to_block
GROUP BY r.contract_address, r.from_block, r.to_block
