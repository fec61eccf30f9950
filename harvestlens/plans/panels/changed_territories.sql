-- Countries whose borders moved.
SELECT unnest(
    ['China', 'Russia', 'Yemen', 'Serbia', 'Vietnam', 'United Kingdom', 'France']
) AS country
