-- needs: daily_whale_share
SELECT d AS date_bucket, whale_share_pct FROM daily_whale_share
