SELECT * EXCLUDE (best_tconst) FROM profiles WHERE genre = 'Comedy'
