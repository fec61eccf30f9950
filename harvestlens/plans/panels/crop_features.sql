-- uses: production_features
SELECT * EXCLUDE (source) FROM production_features WHERE source = 'crops'
