labels AS (
  SELECT DISTINCT lower(regexp_replace(wallet_address, '^\s+|\s+$', '', 'g')) AS wallet_address, label
  FROM address_labels
)
