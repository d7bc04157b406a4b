SELECT genre, count(*) AS num_films, max(numvotes) AS max_num_votes
FROM ranked_records
WHERE genre = 'Comedy' AND averagerating >= 4
GROUP BY genre
