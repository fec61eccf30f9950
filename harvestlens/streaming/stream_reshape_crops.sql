-- uses: reshape_crops
SELECT * FROM reshape_crops
