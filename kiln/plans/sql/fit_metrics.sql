WITH s AS (
  SELECT DISTINCT score_id, run_id, label, prediction, probability FROM account_scores WHERE label IS NOT NULL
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
), w AS (
  SELECT run_id,
         SUM(CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END * support) / SUM(support) AS precision,
         SUM(CASE WHEN support = 0 THEN 0.0 ELSE tp / support END * support) / SUM(support) AS recall,
         SUM(CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2.0 * tp / (predicted + support) END * support)
           / SUM(support) AS f1
  FROM c GROUP BY run_id
), pts AS (
  SELECT run_id, probability,
         SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM s GROUP BY run_id, probability
), cum AS (
  SELECT run_id, pos, neg,
         COALESCE(SUM(neg) OVER (PARTITION BY run_id ORDER BY probability
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM pts
), auc AS (
  SELECT run_id, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                      THEN SUM(pos * (neg_below + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS roc_auc
  FROM cum GROUP BY run_id
), base AS (
  SELECT run_id, COUNT(*) AS rows, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
         AVG(-LN(LEAST(GREATEST(CASE WHEN label = 1 THEN probability ELSE 1 - probability END, 1e-15),
                       1 - 1e-15))) AS log_loss
  FROM s GROUP BY run_id
)
SELECT b.run_id, CAST(b.rows AS BIGINT) AS rows, b.accuracy, w.precision, w.recall, w.f1, b.log_loss, a.roc_auc
FROM base b JOIN w USING (run_id) JOIN auc a USING (run_id)
