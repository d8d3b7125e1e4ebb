-- uses: fact_indicators
SELECT * FROM fact_indicators
