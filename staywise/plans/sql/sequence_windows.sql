SELECT vec_id, CAST(i AS INTEGER) AS slice,
  list_transform(embedding[i + 1 : i + 32], lambda x: CAST(x AS DOUBLE)) AS "values", label
FROM embeddings, range(0, 33) t(i)
WHERE embedding IS NOT NULL
