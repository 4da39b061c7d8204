SELECT post_id AS doc_id, text FROM posts WHERE post_id < 1099511628126
