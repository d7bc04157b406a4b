SELECT genre, primaryname, primarytitle, title
FROM akas
JOIN genre_items ON titleid = genre_items.tconst AND genre = 'Comedy'
JOIN crew_pairs ON titleid = crew_pairs.tconst AND writer = director
JOIN people ON nconst = director
WHERE region = 'RU'
