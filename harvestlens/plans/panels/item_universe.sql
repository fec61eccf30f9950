-- uses: production_features
SELECT DISTINCT item FROM production_features
