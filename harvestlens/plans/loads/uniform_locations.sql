-- The location codes with uniform country names.
-- uses: uniform_names
SELECT code, names.country
FROM location_codes JOIN uniform_names AS names ON spelling = location_codes.country
