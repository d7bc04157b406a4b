SELECT genre, min_rating::INTEGER AS min_rating, count(*) AS num_films, max(numvotes) AS max_num_votes
FROM ranked_records JOIN range(1, 11) floors(min_rating) ON averagerating >= min_rating
WHERE genre IS NOT NULL
GROUP BY ALL
