SELECT split, id, channel_id, first_post_day, days_since_first_post, avg_num_posts_per_day, post_row_number_over_day
FROM posts LEFT JOIN cadence USING (split, id, channel_id)
