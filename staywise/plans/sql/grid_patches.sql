SELECT vec_id, CAST(c * 5 + r AS INTEGER) AS patch,
  list_transform(
    list_concat(embedding[r * 8 + c + 1 : r * 8 + c + 4], embedding[(r + 1) * 8 + c + 1 : (r + 1) * 8 + c + 4],
                embedding[(r + 2) * 8 + c + 1 : (r + 2) * 8 + c + 4], embedding[(r + 3) * 8 + c + 1 : (r + 3) * 8 + c + 4]),
    lambda x: CAST(x AS DOUBLE)) AS "values", label
FROM embeddings, range(0, 5) rr(r), range(0, 5) cc(c)
WHERE embedding IS NOT NULL
