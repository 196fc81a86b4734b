WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, CAST(list_dot_product(asked.vector, found.vector) AS BIGINT) AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id % 50 = 0 AND asked.vec_id != found.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
