WITH holders AS (
  SELECT account_id, min(sex) AS sex, min(education) AS education, min(marriage) AS marriage FROM credit_accounts GROUP BY account_id
), scored AS (
  SELECT score_id, any_value(run_id) AS run_id, any_value(account_id) AS account_id, any_value(label) AS label, any_value(prediction) AS prediction
  FROM account_scores WHERE label IS NOT NULL GROUP BY score_id
), long AS (
  SELECT run_id, label, prediction, unnest(['sex', 'education', 'marriage']) AS attribute, unnest([sex, education, marriage]) AS code
  FROM scored LEFT JOIN holders USING (account_id)
)
SELECT run_id, attribute, code,
       count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE prediction = 1) AS predicted_positives,
       avg((label = prediction)::INT) AS accuracy,
       coalesce(avg((prediction = 1)::INT) FILTER (WHERE label = 1), 0) AS recall,
       coalesce(avg((prediction = 1)::INT) FILTER (WHERE label = 0), 0) AS fpr
FROM long GROUP BY run_id, attribute, code
