-- needs: wallet_rfm
SELECT * FROM wallet_rfm
