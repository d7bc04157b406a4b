-- Every delivered row of both splits, the distinct posts, and their features.
deliveries AS (
    SELECT split, id, channel_id, date AS datetime, date::DATE AS post_day, text, views,
           CASE WHEN views > -101 THEN ln(views::DOUBLE + 101) END AS target
    FROM (SELECT 'train' AS split, * FROM posts_train UNION ALL BY NAME SELECT 'test' AS split, * FROM posts_test)
),
posts AS (
    SELECT DISTINCT *, coalesce(contains(text, 'http'), false)::INTEGER AS post_w_link,
           coalesce(length(text), 0)::INTEGER AS post_length
    FROM deliveries
),
dated_posts AS (SELECT * FROM posts WHERE channel_id IS NOT NULL AND datetime IS NOT NULL),
histories AS (
    SELECT history, split, id, channel_id,
           min(post_day) OVER channel AS first_post_day,
           (post_day - first_post_day)::INTEGER AS days_since_first_post,
           row_number() OVER channel / (days_since_first_post + 1) AS avg_num_posts_per_day,
           (row_number() OVER channel_day)::INTEGER AS post_row_number_over_day
    FROM (
        SELECT 'both' AS history, * FROM dated_posts
        UNION ALL SELECT 'train', * FROM dated_posts WHERE split = 'train'
    )
    WINDOW channel AS (PARTITION BY history, channel_id ORDER BY datetime, id, split),
           channel_day AS (PARTITION BY history, channel_id, post_day ORDER BY datetime, id, split)
),
cadence AS (SELECT * EXCLUDE (history) FROM histories WHERE history = 'both'),
train_cadence AS (SELECT * EXCLUDE (history) FROM histories WHERE history = 'train'),
features AS (
    SELECT split, id, channel_id, post_day, views,
           CASE WHEN split = 'train' THEN coalesce(target, 0) END AS transformed_views,
           coalesce(days_since_first_post, 0) AS days_since_first_post,
           coalesce(avg_num_posts_per_day, 0) AS avg_num_posts_per_day,
           coalesce(post_row_number_over_day, 0) AS post_row_number_over_day,
           coalesce(is_private::INTEGER, 0) AS is_private,
           coalesce(post_count, 0) AS post_count,
           coalesce(user_count, 0) AS user_count,
           coalesce(post_count / nullif(user_count, 0), 0) AS users_activity,
           post_w_link, post_length
    FROM posts LEFT JOIN cadence USING (split, id, channel_id) LEFT JOIN channels USING (channel_id)
)
