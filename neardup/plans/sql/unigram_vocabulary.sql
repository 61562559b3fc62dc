-- Occurrences of every token of the current corpus (tokens split on runs of the six separators).
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY doc_id ORDER BY ingested_at DESC, (text IS NULL) DESC, text DESC) AS rn
  FROM articles
), corpus AS (
  SELECT doc_id, text FROM ranked WHERE rn = 1 AND text IS NOT NULL
), norm AS (
  SELECT doc_id, text,
         regexp_replace(text, '[ \t\n' || chr(11) || '\f\r]+$', '') AS stripped
  FROM corpus
), tokens AS (
  SELECT doc_id,
         CASE WHEN stripped = '' AND text <> '' THEN []
              ELSE string_split(regexp_replace(stripped, '[ \t\n' || chr(11) || '\f\r]+', ' ', 'g'), ' ')
         END AS t
  FROM norm
)
SELECT term, count(*)::BIGINT AS n FROM (SELECT unnest(t) AS term FROM tokens) GROUP BY term
