WITH s AS (
  SELECT DISTINCT score_id, run_id, label, probability FROM account_scores WHERE label IS NOT NULL
), pts AS (
  SELECT run_id, probability AS threshold,
         SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM s GROUP BY run_id, probability
), cum AS (
  SELECT run_id, threshold,
         SUM(pos) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS tp,
         SUM(neg) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS fp,
         SUM(pos) OVER (PARTITION BY run_id) AS all_pos
  FROM pts
)
SELECT run_id, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN all_pos = 0 THEN 0.0 ELSE tp / all_pos END AS recall
FROM cum
