WITH outcomes(rule, failed) AS (
    SELECT 'rating_unreadable', t.averagerating IS NOT NULL AND r.averagerating IS NULL
    FROM rating_texts t JOIN ratings r USING (tconst)
    UNION ALL
    SELECT 'votes_unreadable', t.numvotes IS NOT NULL AND r.numvotes IS NULL
    FROM rating_texts t JOIN ratings r USING (tconst)
    UNION ALL
    SELECT 'ordering_unreadable',
           ordering IS NOT NULL AND TRY_CAST(regexp_extract(ordering, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
    FROM credits
    UNION ALL SELECT 'rating_without_title', (tconst IN (SELECT tconst FROM basics)) IS NOT TRUE FROM ratings
    UNION ALL SELECT 'crew_without_title', (tconst IN (SELECT tconst FROM basics)) IS NOT TRUE FROM crew
    UNION ALL SELECT 'aka_without_title', (titleid IN (SELECT tconst FROM basics)) IS NOT TRUE FROM akas
    UNION ALL SELECT 'credit_without_title', (tconst IN (SELECT tconst FROM basics)) IS NOT TRUE FROM credits
    UNION ALL SELECT 'credit_without_person', (nconst IN (SELECT nconst FROM people)) IS NOT TRUE FROM credits
    UNION ALL SELECT 'aka_repeated', row_number() OVER (PARTITION BY akas) > 1 FROM akas
    UNION ALL SELECT 'credit_repeated', row_number() OVER (PARTITION BY credits) > 1 FROM credits
)
SELECT rule, count(failed) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM unnest([
    'rating_unreadable', 'votes_unreadable', 'ordering_unreadable', 'rating_without_title', 'crew_without_title',
    'aka_without_title', 'credit_without_title', 'credit_without_person', 'aka_repeated', 'credit_repeated'
]) rules(rule)
LEFT JOIN outcomes USING (rule)
GROUP BY rule
