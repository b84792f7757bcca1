WITH s AS (
  SELECT ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id)
           <= CEIL(0.25::DOUBLE * COUNT(*) OVER ()) AS is_test
  FROM credit_accounts
)
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS dataset, CAST(COUNT(*) AS BIGINT) AS num_samples,
       CAST(23 AS BIGINT) AS num_features
FROM s GROUP BY 1
UNION ALL
SELECT 'input', CAST(COUNT(*) AS BIGINT), CAST(23 AS BIGINT) FROM credit_accounts
