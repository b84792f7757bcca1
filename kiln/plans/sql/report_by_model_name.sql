WITH runs AS (
  SELECT *, LOWER(TRIM(model_name, E' \t\n\r')) AS name FROM model_runs WHERE status = 'finished'
), latest AS (
  SELECT name, run_id, model_version, n_estimators, learning_rate,
         ROW_NUMBER() OVER (PARTITION BY name ORDER BY model_version DESC, started_at DESC) AS rn
  FROM runs
), s AS (
  SELECT DISTINCT score_id, run_id, label, prediction FROM account_scores WHERE label IS NOT NULL
), per_run AS (
  SELECT run_id, COUNT(*) AS scored, SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS correct
  FROM s GROUP BY run_id
)
SELECT l.name AS model_name, l.run_id, l.model_version, l.n_estimators, l.learning_rate,
       CAST(COALESCE(p.scored, 0) AS BIGINT) AS scored,
       CASE WHEN COALESCE(p.scored, 0) > 0 THEN p.correct / p.scored END AS accuracy
FROM latest l LEFT JOIN per_run p USING (run_id)
WHERE l.rn = 1
