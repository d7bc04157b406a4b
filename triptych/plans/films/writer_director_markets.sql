SELECT genre, region, count(DISTINCT tconst) AS num_titles, count(DISTINCT director) AS num_directors
FROM crew_pairs
JOIN genre_items USING (tconst)
JOIN people ON nconst = director
JOIN akas ON titleid = tconst
WHERE director = writer AND genre IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
