-- needs: dim_wallets
SELECT * FROM dim_wallets
