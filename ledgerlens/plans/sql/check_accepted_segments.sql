-- needs: dim_wallets
SELECT wallet_address, segment FROM dim_wallets
WHERE segment IS NOT NULL AND segment NOT IN ('whale', 'active_trader', 'retail', 'bot')
