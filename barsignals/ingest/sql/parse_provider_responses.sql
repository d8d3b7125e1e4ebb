-- uses: response_bodies
SELECT response_id, CAST(position AS INTEGER) AS position, symbol,
       bar ->> 'datetime' AS datetime,
       bar ->> 'open' AS open,
       bar ->> 'high' AS high,
       bar ->> 'low' AS low,
       bar ->> 'close' AS close,
       bar ->> 'volume' AS volume
FROM (
    SELECT response_id, symbol, unnest(elements) AS bar, generate_subscripts(elements, 1) AS position
    FROM response_bodies
)
