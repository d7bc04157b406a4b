WITH measured AS (SELECT *, sqrt(list_dot_product(v, v)) AS length FROM val),
label_order AS (
    SELECT q.vec_id, q.label = n.label AS is_own,
           row_number() OVER (
               PARTITION BY q.vec_id
               ORDER BY min((-coalesce(list_dot_product(q.v, n.v) / nullif(q.length * n.length, 0), 0), n.vec_id))
           ) AS place
    FROM measured q JOIN measured n ON q.vec_id <> n.vec_id
    GROUP BY q.vec_id, q.label, n.label
)
SELECT n, (SELECT count(*) FROM val) AS num_vectors, count(vec_id) AS hits, count(vec_id) / nullif(
    (SELECT count(*) FROM val), 0
) AS accuracy
FROM (VALUES (1), (5)) depths(n) LEFT JOIN label_order ON is_own AND place <= n
GROUP BY n
