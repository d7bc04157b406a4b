SELECT genre, count(*) AS num_films FROM genre_items WHERE genre = 'Comedy' GROUP BY genre
