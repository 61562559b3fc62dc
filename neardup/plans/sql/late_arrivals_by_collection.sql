-- Rows arriving more than 48 hours after publication, per collection.
WITH rows AS (
  SELECT DISTINCT * FROM articles
), lagged AS (
  SELECT collection, epoch_us(ingested_at) - epoch_us(published_at) AS lag
  FROM rows WHERE published_at IS NOT NULL
)
SELECT collection, count(*)::BIGINT AS n_rows,
       sum(CASE WHEN lag > 48 * 3600000000 THEN 1 ELSE 0 END)::BIGINT AS n_late,
       sum(CASE WHEN lag > 48 * 3600000000 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_late,
       max(lag) / 3600000000.0 AS max_lag_hours
FROM lagged GROUP BY collection
