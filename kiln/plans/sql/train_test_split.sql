SELECT *,
       ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id)
         <= CEIL(0.25::DOUBLE * COUNT(*) OVER ()) AS is_test
FROM credit_accounts
