WITH s AS (
  SELECT DISTINCT score_id, run_id, label, prediction FROM account_scores WHERE label IS NOT NULL
), cm AS (
  SELECT run_id, label, prediction, COUNT(*) AS n FROM s GROUP BY run_id, label, prediction
), classes AS (
  SELECT run_id, label AS class FROM cm UNION SELECT run_id, prediction FROM cm
), c AS (
  SELECT k.run_id, k.class,
         SUM(CASE WHEN cm.label = k.class AND cm.prediction = k.class THEN n ELSE 0 END) AS tp,
         SUM(CASE WHEN cm.prediction = k.class THEN n ELSE 0 END) AS predicted,
         SUM(CASE WHEN cm.label = k.class THEN n ELSE 0 END) AS support
  FROM classes k JOIN cm ON cm.run_id = k.run_id
  GROUP BY k.run_id, k.class
)
SELECT run_id, CAST(class AS BIGINT) AS class, CAST(tp AS BIGINT) AS tp, CAST(predicted AS BIGINT) AS predicted,
       CAST(support AS BIGINT) AS support,
       CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
       CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2.0 * tp / (predicted + support) END AS f1
FROM c
