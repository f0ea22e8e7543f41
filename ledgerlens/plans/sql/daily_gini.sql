-- needs: daily_gini
SELECT d AS date_bucket, wallets, floor(gini * 1e6 + 0.5) / 1e6 AS gini_coefficient
FROM daily_gini
