-- One verdict per unordered judged pair from each judge's latest verdict.
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY judgement_id) AS c FROM pair_judgements) WHERE c = 1
), valid AS (
  SELECT judge, least(doc_a, doc_b) AS id_a, greatest(doc_a, doc_b) AS id_b, same_story, judged_at, judgement_id
  FROM once WHERE same_story IS NOT NULL AND doc_a <> doc_b
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY judge, id_a, id_b
                                              ORDER BY judged_at DESC, judgement_id DESC) AS r FROM valid)
  WHERE r = 1
), agg AS (
  SELECT id_a, id_b, sum(CASE WHEN same_story THEN 1 ELSE 0 END)::BIGINT AS n_yes,
         sum(CASE WHEN same_story THEN 0 ELSE 1 END)::BIGINT AS n_no
  FROM latest GROUP BY id_a, id_b
)
SELECT id_a, id_b, n_yes, n_no,
       CASE WHEN n_yes > n_no THEN true WHEN n_no > n_yes THEN false ELSE NULL END AS consensus,
       (n_yes > 0 AND n_no > 0) AS conflict
FROM agg
