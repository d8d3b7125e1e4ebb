-- uses: parsed_texts
SELECT * EXCLUDE (datetime, volume), close AS adj_close, coalesce(volume, 0) AS volume
FROM parsed_texts
WHERE COLUMNS(['symbol', 'fetched_at', 'open', 'high', 'low', 'close']) IS NOT NULL
