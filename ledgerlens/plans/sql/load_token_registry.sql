-- needs: registry
SELECT * FROM registry
