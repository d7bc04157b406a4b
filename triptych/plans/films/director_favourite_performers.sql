SELECT director, d.primaryname AS director_name, performer, p.primaryname AS performer_name, num_titles
FROM (SELECT director, performer, count(*) AS num_titles FROM shared_titles WHERE director <> performer GROUP BY ALL)
LEFT JOIN people d ON d.nconst = director
LEFT JOIN people p ON p.nconst = performer
QUALIFY row_number() OVER (PARTITION BY director ORDER BY num_titles DESC, performer) = 1
