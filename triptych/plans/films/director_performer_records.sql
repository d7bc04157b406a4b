SELECT director, performer, count(*) AS num_titles, max(numvotes) AS max_votes,
       sum(averagerating::DOUBLE * numvotes) / nullif(sum(numvotes), 0) AS avg_weighted_rating
FROM shared_titles LEFT JOIN ratings USING (tconst)
GROUP BY ALL
