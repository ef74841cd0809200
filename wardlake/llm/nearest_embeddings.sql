WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT queries.vec_id AS query_id,
       (row_number() OVER (
          PARTITION BY queries.vec_id
          ORDER BY list_inner_product(queries.components, vectors.components) DESC, vectors.vec_id
        ))::INTEGER AS rank,
       vectors.vec_id,
       list_inner_product(queries.components, vectors.components)::BIGINT AS score
FROM vectors AS queries JOIN vectors ON vectors.vec_id <> queries.vec_id
WHERE queries.vec_id % 50 = 0
QUALIFY rank <= 5
