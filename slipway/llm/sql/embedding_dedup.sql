-- The groups of embeddings with a cosine of 0.9 or more, from all pairs.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON node = one
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(node) AS component_id,
    vec_id = min(node) AS kept
FROM reached
GROUP BY vec_id
