SELECT n, count(vec_id) AS num_vectors, count(*) FILTER (list_contains(labels[:n], label)) AS hits,
       hits / nullif(num_vectors, 0) AS accuracy
FROM (VALUES (1), (5)) depths(n) LEFT JOIN predictions ON true
GROUP BY n
