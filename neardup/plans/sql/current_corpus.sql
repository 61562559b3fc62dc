-- Latest version of each document; a removal (null text) wins ties, then the greatest text.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY doc_id
           ORDER BY ingested_at DESC, (text IS NULL) DESC, text DESC, collection DESC, published_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM articles)
)
SELECT doc_id, collection, text, published_at, ingested_at
FROM ranked WHERE rn = 1 AND text IS NOT NULL
