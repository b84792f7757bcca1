WITH s AS (
  SELECT DISTINCT score_id, run_id, label, prediction, scored_at FROM account_scores WHERE label IS NOT NULL
), d AS (
  SELECT run_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,
         CAST(SUM(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
         CAST(SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp
  FROM s GROUP BY ALL
)
SELECT run_id, day, tn, fp, fn, tp,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tn + tp) / (tn + fp + fn + tp) END AS accuracy
FROM d
