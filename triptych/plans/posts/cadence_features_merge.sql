SELECT split, id, merged.channel_id,
       merged.days_since_first_post, merged.avg_num_posts_per_day, merged.post_row_number_over_day,
       CASE WHEN split = 'test' THEN 'inserted' WHEN merged = stored THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM cadence merged LEFT JOIN train_cadence stored USING (split, id)
