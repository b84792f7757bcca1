WITH s AS (
  SELECT *,
         ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id)
           <= CEIL(0.25::DOUBLE * COUNT(*) OVER ()) AS is_test
  FROM credit_accounts
), sides AS (
  SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS side, COUNT(*) AS rows,
         SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END) AS positives, SUM(account_id) AS id_sum
  FROM s GROUP BY 1
  UNION ALL
  SELECT 'all', COUNT(*), SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END), SUM(account_id)
  FROM s
)
SELECT side, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives, positives / rows AS share,
       CASE WHEN positives > 0 AND positives < rows THEN LN((positives / rows) / (1 - positives / rows)) END
         AS log_odds,
       CAST(id_sum AS BIGINT) AS id_sum
FROM sides
