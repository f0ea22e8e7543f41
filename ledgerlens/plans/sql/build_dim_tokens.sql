-- needs: dim_tokens
SELECT * FROM dim_tokens
