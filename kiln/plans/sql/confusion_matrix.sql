WITH s AS (
  SELECT DISTINCT score_id, run_id, label, prediction FROM account_scores WHERE label IS NOT NULL
), cm AS (
  SELECT run_id, label, prediction, COUNT(*) AS n FROM s GROUP BY run_id, label, prediction
), classes AS (
  SELECT run_id, label AS class FROM cm UNION SELECT run_id, prediction FROM cm
), pairs AS (
  SELECT a.run_id, a.class AS label, b.class AS prediction
  FROM classes a JOIN classes b ON a.run_id = b.run_id
), true_rows AS (
  SELECT run_id, label, SUM(n) AS t FROM cm GROUP BY run_id, label
)
SELECT p.run_id, CAST(p.label AS BIGINT) AS label, CAST(p.prediction AS BIGINT) AS prediction,
       CAST(COALESCE(cm.n, 0) AS BIGINT) AS count,
       CASE WHEN COALESCE(t.t, 0) = 0 THEN 0.0 ELSE COALESCE(cm.n, 0) / t.t END AS share
FROM pairs p
LEFT JOIN cm ON cm.run_id = p.run_id AND cm.label = p.label AND cm.prediction = p.prediction
LEFT JOIN true_rows t ON t.run_id = p.run_id AND t.label = p.label
