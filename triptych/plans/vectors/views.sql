-- All distances by brute force, each query's labels in neighbour order, and the triplet anchors.
vectors AS (SELECT vec_id, split, label, embedding::DOUBLE[] AS v FROM image_embeddings),
val AS (SELECT * FROM vectors WHERE split = 'val'),
val_pairs AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbor_id, q.label AS query_label, n.label AS neighbor_label,
           list_distance(q.v, n.v) AS dist
    FROM val q, val n
),
predictions AS (
    SELECT vec_id, label, coalesce(list(neighbor_label ORDER BY best) FILTER (best IS NOT NULL), [])[:5] AS labels
    FROM val
    LEFT JOIN (
        SELECT query_id, neighbor_label, min((dist, neighbor_id)) AS best
        FROM val_pairs WHERE query_id <> neighbor_id GROUP BY ALL
    ) ON query_id = vec_id
    GROUP BY vec_id, label
),
anchors AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY vec_id) - 1 AS number
    FROM (
        SELECT * FROM vectors
        QUALIFY count(*) OVER (PARTITION BY split, label) BETWEEN 2 AND count(*) OVER (PARTITION BY split) - 1
    )
)
