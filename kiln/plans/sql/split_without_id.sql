WITH t AS (
  SELECT *,
         concat_ws('|', account_id,
           printf('%.2f', CASE WHEN limit_bal = 0 THEN 0.0 ELSE limit_bal END),
           sex, education, marriage, age, pay_0, pay_2, pay_3, pay_4, pay_5, pay_6,
           printf('%.2f', CASE WHEN bill_amt1 = 0 THEN 0.0 ELSE bill_amt1 END),
           printf('%.2f', CASE WHEN bill_amt2 = 0 THEN 0.0 ELSE bill_amt2 END),
           printf('%.2f', CASE WHEN bill_amt3 = 0 THEN 0.0 ELSE bill_amt3 END),
           printf('%.2f', CASE WHEN bill_amt4 = 0 THEN 0.0 ELSE bill_amt4 END),
           printf('%.2f', CASE WHEN bill_amt5 = 0 THEN 0.0 ELSE bill_amt5 END),
           printf('%.2f', CASE WHEN bill_amt6 = 0 THEN 0.0 ELSE bill_amt6 END),
           printf('%.2f', CASE WHEN pay_amt1 = 0 THEN 0.0 ELSE pay_amt1 END),
           printf('%.2f', CASE WHEN pay_amt2 = 0 THEN 0.0 ELSE pay_amt2 END),
           printf('%.2f', CASE WHEN pay_amt3 = 0 THEN 0.0 ELSE pay_amt3 END),
           printf('%.2f', CASE WHEN pay_amt4 = 0 THEN 0.0 ELSE pay_amt4 END),
           printf('%.2f', CASE WHEN pay_amt5 = 0 THEN 0.0 ELSE pay_amt5 END),
           printf('%.2f', CASE WHEN pay_amt6 = 0 THEN 0.0 ELSE pay_amt6 END),
           default_payment_next_month) AS txt
  FROM credit_accounts
), k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY txt) AS copy FROM t
), s AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY md5('42:' || txt || ':' || CAST(copy AS VARCHAR)), txt, copy)
              <= CEIL(0.25::DOUBLE * COUNT(*) OVER ()) AS is_test
  FROM k
)
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS side, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(SUM(CASE WHEN copy > 1 THEN 1 ELSE 0 END) AS BIGINT) AS copies
FROM s GROUP BY 1
