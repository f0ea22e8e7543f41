-- needs: volume_zscores
SELECT * FROM volume_zscores
