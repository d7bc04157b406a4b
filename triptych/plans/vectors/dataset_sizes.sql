SELECT dataset, split, count(*) AS num_samples, count(*) - count(label) AS unlabelled,
       count(DISTINCT label) AS num_labels, count(*) FILTER (size = 1) AS single_labels, max(size) AS largest_label_size
FROM (
    SELECT *, count(label) OVER (PARTITION BY dataset, split, label) AS size
    FROM (
        SELECT 'image_manifest' AS dataset, split, label FROM image_manifest
        UNION ALL SELECT 'image_embeddings', split, label FROM image_embeddings
    )
)
GROUP BY dataset, split
