-- uses: clean_texts
SELECT * EXCLUDE (response_id, position) FROM clean_texts WHERE feed_id IS NOT NULL
