SELECT tconst, nconst, TRY_CAST(regexp_extract(ordering, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS ordering,
       category, job, characters
FROM performances
