SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY dist, neighbor_id)::INTEGER AS place,
       neighbor_id, neighbor_label, dist
FROM val_pairs
WHERE query_id <> neighbor_id
QUALIFY place <= 10
