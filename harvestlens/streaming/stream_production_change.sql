-- uses: production_changes
SELECT * FROM production_changes
