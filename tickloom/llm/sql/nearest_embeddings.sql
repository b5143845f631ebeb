-- Every query against every vector of its length, by the number of signs that differ.
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS signs
    FROM embeddings WHERE len(embedding) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
           len(list_filter(q.signs, lambda sign, i: sign <> c.signs[i])) AS distance
    FROM codes q JOIN codes c ON len(q.signs) = len(c.signs)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INTEGER AS rank,
       neighbor_id, distance
FROM pairs QUALIFY rank <= 10
