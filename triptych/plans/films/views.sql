-- The dumps with missing fields as nulls, and the curated tables.
basics AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM title_basics_csv),
rating_texts AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM title_ratings_csv),
crew AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM title_crew_csv),
people AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM name_basics_csv),
akas AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM title_akas_csv),
credits AS (SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM title_principals_csv),
ratings AS (
    SELECT tconst,
           TRY_CAST(averagerating AS DECIMAL(3, 1)) AS averagerating,
           TRY_CAST(regexp_extract(numvotes, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS numvotes
    FROM rating_texts
),
genre_items AS (SELECT tconst, primarytitle, nullif(unnest(string_split(genres, ',')), '') AS genre FROM basics),
director_items AS (SELECT tconst, unnest(string_split(directors, ',')) AS director FROM crew),
writer_items AS (SELECT tconst, unnest(string_split(writers, ',')) AS writer FROM crew),
crew_pairs AS (SELECT * FROM director_items JOIN writer_items USING (tconst)),
-- Intermediate results that several reports share.
ranked_records AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY genre ORDER BY averagerating DESC NULLS LAST, numvotes DESC NULLS LAST, tconst
           ) AS place
    FROM genre_items JOIN ratings USING (tconst)
),
profiles AS (
    SELECT totals.*, tconst AS best_tconst, primarytitle AS best_film_title, averagerating AS best_film_rating
    FROM (
        SELECT genre, count(*) AS num_films,
               sum(averagerating::DOUBLE * numvotes) / nullif(sum(numvotes), 0) AS avg_weighted_rating
        FROM genre_items LEFT JOIN ratings USING (tconst)
        GROUP BY genre
    ) totals
    JOIN ranked_records best ON best.genre = totals.genre AND place = 1
),
careers AS (
    SELECT nconst, count(*) AS num_films, count(DISTINCT tconst) AS distinct_titles, max(numvotes) AS max_votes,
           sum((averagerating * 10)::BIGINT * numvotes) / nullif(sum(numvotes), 0) / 10 AS avg_weighted_rating
    FROM credits JOIN genre_items USING (tconst) LEFT JOIN ratings USING (tconst)
    WHERE nconst IS NOT NULL AND category IN ('director', 'actor', 'actress', 'self')
    GROUP BY nconst
),
performances AS (SELECT * FROM credits WHERE category IN ('actor', 'actress', 'self')),
shared_titles AS (
    SELECT DISTINCT tconst, director, nconst AS performer
    FROM director_items JOIN performances USING (tconst)
    WHERE director <> '' AND nconst IS NOT NULL
)
