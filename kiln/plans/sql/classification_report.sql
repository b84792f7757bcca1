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
), m AS (
  SELECT run_id, class, support,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r,
         CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2.0 * tp / (predicted + support) END AS f
  FROM c
), t AS (
  SELECT run_id, SUM(n) AS n, SUM(CASE WHEN label = prediction THEN n ELSE 0 END) AS correct FROM cm GROUP BY run_id
)
SELECT run_id, CAST(class AS VARCHAR) AS "row", p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support FROM m
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, correct / n, CAST(n AS BIGINT) FROM t
UNION ALL
SELECT m.run_id, 'macro avg', AVG(p), AVG(r), AVG(f), CAST(ANY_VALUE(t.n) AS BIGINT)
FROM m JOIN t USING (run_id) GROUP BY m.run_id
UNION ALL
SELECT m.run_id, 'weighted avg', SUM(p * support) / SUM(support), SUM(r * support) / SUM(support),
       SUM(f * support) / SUM(support), CAST(ANY_VALUE(t.n) AS BIGINT)
FROM m JOIN t USING (run_id) GROUP BY m.run_id
