SELECT split, id, previous_posts, previous_posts_per_day, previous_mean_target
FROM posts
LEFT JOIN (
    SELECT split, id, count(*) OVER earlier AS previous_posts,
           previous_posts / (post_day - min(post_day) OVER earlier) AS previous_posts_per_day,
           avg(target) OVER earlier AS previous_mean_target
    FROM dated_posts
    WINDOW earlier AS (
        PARTITION BY channel_id ORDER BY post_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
) USING (split, id)
