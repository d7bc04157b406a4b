SELECT tconst, primarytitle, genre FROM genre_items
