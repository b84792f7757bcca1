WITH outcomes AS (
  SELECT account_id, min(default_payment_next_month) AS outcome FROM credit_accounts GROUP BY account_id
), scores AS (
  SELECT score_id, any_value(run_id) AS run_id, any_value(account_id) AS account_id, any_value(prediction) AS prediction, max(label) AS label
  FROM account_scores GROUP BY score_id
), merged AS (
  SELECT s.*, coalesce(s.label, o.outcome) AS filled_label FROM scores s LEFT JOIN outcomes o USING (account_id)
)
SELECT run_id,
       count(*) AS scores,
       count(*) FILTER (WHERE label IS NULL AND filled_label IS NOT NULL) AS filled,
       count(*) FILTER (WHERE filled_label IS NULL) AS unknown,
       avg((label = prediction)::INT) AS accuracy_before,
       avg((filled_label = prediction)::INT) AS accuracy_after
FROM merged GROUP BY run_id
