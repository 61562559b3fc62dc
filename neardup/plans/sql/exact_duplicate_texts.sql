-- Groups of current documents with exactly equal texts.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY doc_id ORDER BY ingested_at DESC, (text IS NULL) DESC, text DESC) AS rn
  FROM articles
), corpus AS (
  SELECT doc_id, text FROM ranked WHERE rn = 1 AND text IS NOT NULL
)
SELECT list_sort(list(doc_id)) AS members, count(*)::BIGINT AS n_members, length(text)::BIGINT AS n_chars
FROM corpus GROUP BY text HAVING count(*) > 1
