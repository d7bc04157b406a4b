SELECT split, id, channel_id, is_private, post_count, user_count, post_count / nullif(user_count, 0) AS users_activity
FROM posts LEFT JOIN channels USING (channel_id)
