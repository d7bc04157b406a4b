WITH described AS (
    SELECT nconst, {name: primaryname, films: num_films, rating: avg_weighted_rating, votes: max_votes} AS person
    FROM careers JOIN people USING (nconst)
),
joint AS (
    SELECT d.person AS directing, p.person AS performing, count(*) AS num_films, max(numvotes) AS max_votes,
           sum(averagerating::DOUBLE * numvotes) / nullif(sum(numvotes), 0) AS avg_weighted_rating
    FROM performances
    JOIN crew_pairs USING (tconst)
    JOIN genre_items USING (tconst)
    LEFT JOIN ratings USING (tconst)
    JOIN described p ON p.nconst = performances.nconst
    JOIN described d ON d.nconst = director
    WHERE director = 'nm99000001'
    GROUP BY ALL
)
SELECT directing.name AS director_name, directing.films AS director_num_films,
       directing.rating AS director_avg_rating, directing.votes AS director_max_votes,
       performing.name AS fav_name, performing.films AS fav_num_films,
       performing.rating AS fav_avg_rating, performing.votes AS fav_max_votes,
       num_films, max_votes, avg_weighted_rating
FROM joint
