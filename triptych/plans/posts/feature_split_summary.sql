SELECT split, feature, count(*) AS num_posts, count(*) FILTER (value = 0) AS zero_posts,
       avg(value) AS mean_value, stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN min(value) < max(value) AND min(transformed_views) < max(transformed_views)
            THEN corr(value, transformed_views) END AS target_correlation
FROM (
    UNPIVOT features ON COLUMNS(* EXCLUDE (split, id, channel_id, post_day, views, transformed_views))
    INTO NAME feature VALUE value
)
GROUP BY split, feature
