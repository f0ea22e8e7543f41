-- needs: rfm_features
SELECT * FROM rfm_features
