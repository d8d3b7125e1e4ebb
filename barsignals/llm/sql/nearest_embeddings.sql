-- Every query against every other vector.
WITH vectors AS (
    SELECT vec_id, [floor(256 * value::DOUBLE) FOR value IN embedding] AS vector
    FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
