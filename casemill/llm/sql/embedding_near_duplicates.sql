WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), linked AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM comparable a JOIN comparable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT l.vec_id, r.other FROM linked l JOIN reached r ON l.other = r.vec_id
    WHERE r.other < l.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM linked l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached r
GROUP BY vec_id
