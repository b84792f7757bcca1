WITH s AS (
  SELECT DISTINCT score_id, run_id, account_id, label, prediction FROM account_scores WHERE label IS NOT NULL
), champ AS (
  SELECT account_id, label AS c_label, prediction AS c_pred FROM s WHERE run_id = 5017
)
SELECT o.run_id, CAST(COUNT(*) AS BIGINT) AS common,
       AVG(CASE WHEN c.c_pred = c.c_label THEN 1.0 ELSE 0.0 END) AS champion_accuracy,
       AVG(CASE WHEN o.prediction = o.label THEN 1.0 ELSE 0.0 END) AS run_accuracy,
       CAST(SUM(CASE WHEN c.c_pred <> c.c_label AND o.prediction <> o.label THEN 1 ELSE 0 END) AS BIGINT)
         AS both_wrong
FROM s o JOIN champ c ON o.account_id = c.account_id
WHERE o.run_id <> 5017
GROUP BY o.run_id
