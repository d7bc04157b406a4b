SELECT split, id, post_w_link, post_length FROM posts
