SELECT DISTINCT symbol FROM (SELECT unnest(string_split(symbols, ',')) AS symbol FROM watchlists)
WHERE symbol != ''
