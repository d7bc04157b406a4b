SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY averagerating DESC, numvotes DESC NULLS LAST, tconst
       )::INTEGER AS place,
       tconst, primarytitle, averagerating, numvotes
FROM (SELECT DISTINCT * FROM genre_items) JOIN ratings USING (tconst)
WHERE genre IS NOT NULL AND averagerating IS NOT NULL
QUALIFY place <= 10
