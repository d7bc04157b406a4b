SELECT label, count(*) AS num_vectors, count(*) FILTER (labels[1] = label) AS hits_1,
       count(*) FILTER (list_contains(labels, label)) AS hits_5, confused_with
FROM predictions
LEFT JOIN (
    SELECT label, labels[1] AS confused_with FROM predictions WHERE labels[1] <> label GROUP BY label, labels[1]
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, labels[1]) = 1
) USING (label)
GROUP BY label, confused_with
