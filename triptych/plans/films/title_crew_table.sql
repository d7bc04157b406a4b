SELECT tconst, director, writer FROM crew_pairs
