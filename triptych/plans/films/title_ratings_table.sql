SELECT tconst, averagerating, numvotes FROM ratings
