SELECT post_id AS doc_id, CASE WHEN text = '' THEN NULL ELSE text END AS text FROM posts
