WITH codes AS (
    SELECT channel_id, row_number() OVER (ORDER BY channel_id) - 1 AS code
    FROM (SELECT DISTINCT channel_id FROM posts_train WHERE channel_id IS NOT NULL)
)
SELECT split, id, channel_id, coalesce(code, (SELECT count(*) FROM codes)) AS code
FROM posts LEFT JOIN codes USING (channel_id)
