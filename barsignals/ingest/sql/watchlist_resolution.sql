WITH entries AS (
    SELECT watchlist_id, pieces, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS position
    FROM (SELECT watchlist_id, string_split(symbols, ',') AS pieces FROM watchlists)
)
SELECT watchlist_id, CAST(position AS INTEGER) AS position, entry, ticker_id,
       CASE WHEN ticker_id IS NULL THEN 'unknown' WHEN is_active THEN 'active' ELSE 'inactive' END AS state,
       list_position(pieces, entry) < position AS repeated
FROM entries LEFT JOIN tickers ON symbol = entry
