SELECT split, count(*) AS num_rows, count(DISTINCT id) AS num_posts,
       count(DISTINCT id) FILTER (d.channel_id IS NULL) AS no_channel,
       count(DISTINCT id) FILTER (datetime IS NULL) AS no_date,
       count(DISTINCT id) FILTER (d.channel_id IS NOT NULL AND c.channel_id IS NULL) AS unknown_channel,
       count(DISTINCT id) FILTER (user_count = 0) AS zero_users,
       count(DISTINCT id) FILTER (split = 'train' AND coalesce(views, -1) < 0) AS bad_views,
       count(DISTINCT shared_id) AS in_both_splits
FROM deliveries d
LEFT JOIN channels c ON c.channel_id = d.channel_id
LEFT JOIN (SELECT id AS shared_id FROM posts_train INTERSECT SELECT id FROM posts_test) ON shared_id = id
GROUP BY split
