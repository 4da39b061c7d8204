WITH RECURSIVE cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
),
placed AS (
  SELECT post_id AS doc_id, post_id AS root_id, 0 AS depth FROM cur
  WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM cur)
  UNION ALL
  SELECT cur.post_id, placed.root_id, placed.depth + 1 FROM placed JOIN cur ON cur.reply_to = placed.doc_id
)
SELECT cur.post_id AS doc_id, root_id, depth,
  CASE WHEN root_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_id) END AS thread_size
FROM cur LEFT JOIN placed ON placed.doc_id = cur.post_id
