WITH components AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS place FROM embeddings),
usable AS (
    SELECT * FROM components QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           sum(floor(256 * q.x)::BIGINT * floor(256 * c.x)::BIGINT)::BIGINT AS score
    FROM usable q JOIN usable c USING (place)
    WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    GROUP BY q.vec_id, c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
